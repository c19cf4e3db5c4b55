-- uses: log_entries
SELECT report_name, report_time,
       coalesce(sum(DISTINCT flag) FILTER (flag IN (1, 10, 100)), 0)::INT AS flag,
       min(logged_at) FILTER (flag = 1) AS data_at,
       min(logged_at) FILTER (flag = 10) AS location_at,
       min(logged_at) FILTER (flag = 100) AS voice_at
FROM log_entries
WHERE entry_kind = 'FEED' AND report_name IS NOT NULL AND report_time IS NOT NULL
GROUP BY report_name, report_time
