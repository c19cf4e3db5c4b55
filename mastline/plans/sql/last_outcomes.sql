-- uses: log_entries
SELECT job_name, if(status IN ('SUCCEEDED', 'SUCCEDED'), 'DONE', status) AS outcome,
       count(*) OVER (PARTITION BY job_name) AS outcomes
FROM log_entries WHERE entry_kind = 'OUTCOME'
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY entry_id DESC) = 1
