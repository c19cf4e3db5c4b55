-- uses: traffic
SELECT * REPLACE (TIMESTAMP '2024-03-08 17:00:00' AS report_time)
FROM traffic
WHERE seen_at >= TIMESTAMP '2024-03-08 14:00:00' AND seen_at < TIMESTAMP '2024-03-08 17:00:00'
  AND loaded_at <= TIMESTAMP '2024-03-08 18:20:00'
