-- uses: log_entries
SELECT report_name, not_done, in_status
FROM (SELECT DISTINCT report_name FROM log_entries WHERE entry_kind = 'TASK' AND report_name IS NOT NULL)
LEFT JOIN (
    SELECT report_name, count(*) FILTER (status IS DISTINCT FROM 'DONE') AS not_done,
           count(*) FILTER (status = 'FAILED') AS in_status
    FROM log_entries
    WHERE entry_kind = 'TASK' AND report_time BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-03-01'
    GROUP BY 1
) USING (report_name)
