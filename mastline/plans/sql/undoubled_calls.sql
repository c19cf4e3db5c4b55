-- uses: cdr_normalize
SELECT * FROM (
    SELECT * FROM cdr_normalize WHERE subscriber IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscriber, start_time ORDER BY msc NULLS LAST, record_id) <> 2
)
WHERE NOT starts_with(called_number, 'B')
