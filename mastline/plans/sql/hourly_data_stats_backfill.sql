SELECT strftime(open_time, 'CD_%Y%m%d_%H') AS bucket_label, msisdn, count(DISTINCT record_id) AS session_count
FROM sessions
WHERE open_time >= TIMESTAMP '2024-01-22' AND open_time < TIMESTAMP '2024-03-11' AND msisdn <> ''
GROUP BY 1, 2
