-- uses: counted_traffic
SELECT report_time, lac, cellid, count(DISTINCT msisdn) AS data_count
FROM (
    SELECT * FROM counted_traffic WHERE feed = 'sessions' AND msisdn IS NOT NULL
    QUALIFY seen_at = max(seen_at) OVER (PARTITION BY report_time, msisdn)
)
GROUP BY ALL
