-- uses: log_entries, last_outcomes, run_backlog
SELECT entry_id, report_name, report_time, status AS old_status,
       CASE WHEN dispatched OR status = 'ACTIVE' THEN if(outcomes IS NULL, 'ACTIVE', outcome)
            ELSE status END AS new_status,
       dispatched
FROM (SELECT *, entry_id IN (SELECT entry_id FROM run_backlog) AS dispatched FROM log_entries)
LEFT JOIN last_outcomes o ON o.job_name = concat(job_prefix, entry_id)
WHERE entry_kind = 'TASK'
