-- uses: log_entries, logged_windows
WITH expected AS (
    SELECT DISTINCT report_name, times.report_time
    FROM log_entries,
         generate_series(TIMESTAMP '2024-01-22', TIMESTAMP '2024-03-11', INTERVAL 3 HOUR) times(report_time)
    WHERE entry_kind = 'FEED' AND report_name IS NOT NULL
)
SELECT report_name, report_time, report_time - INTERVAL 3 HOUR AS window_start, coalesce(w.flag, 0) AS flag,
       CASE coalesce(w.flag, 0) WHEN 0 THEN 'missing' WHEN 111 THEN 'complete' ELSE 'partial' END AS gap_state,
       nullif(concat_ws(',', if(data_at IS NULL, 'data', NULL), if(location_at IS NULL, 'location', NULL),
                        if(voice_at IS NULL, 'voice', NULL)), '') AS missing_feeds
FROM expected LEFT JOIN logged_windows w USING (report_name, report_time)
