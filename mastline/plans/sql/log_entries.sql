-- The task log with empty text as null.
SELECT * REPLACE (nullif(report_name, '') AS report_name, nullif(job_prefix, '') AS job_prefix,
                  nullif(status, '') AS status, nullif(job_name, '') AS job_name)
FROM task_log
