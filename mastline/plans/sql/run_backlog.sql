-- uses: log_entries
SELECT entry_id, report_name, report_time, job_prefix
FROM (
    SELECT * FROM log_entries WHERE entry_kind = 'TASK' AND status = 'READY'
    QUALIFY row_number() OVER (PARTITION BY report_name ORDER BY report_time NULLS LAST, entry_id) = 1
) t
WHERE NOT EXISTS (
    SELECT 1 FROM log_entries r WHERE r.entry_kind = 'RUNNING' AND starts_with(r.job_name, t.job_prefix)
)
