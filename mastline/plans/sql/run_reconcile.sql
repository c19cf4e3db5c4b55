-- uses: log_entries, last_outcomes
SELECT entry_id, report_name, concat(job_prefix, entry_id) AS job_name,
       if(outcomes IS NULL, 'ACTIVE', outcome) AS new_status, coalesce(outcomes, 0) AS outcomes
FROM log_entries LEFT JOIN last_outcomes o ON o.job_name = concat(job_prefix, entry_id)
WHERE entry_kind = 'TASK' AND status = 'ACTIVE'
