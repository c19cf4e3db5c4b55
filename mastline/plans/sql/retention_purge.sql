WITH labelled AS (
    SELECT 'cdrs' AS table_name, coalesce(strftime(event_date, 'CV_%Y%m%d'), 'CV_MAX') AS bucket_label,
           date_trunc('day', event_date) < TIMESTAMP '2024-02-20 10:20:00' IS TRUE AS expired
    FROM cdrs
    UNION ALL
    SELECT 'locations', coalesce(strftime(date_occurrence, 'CL_%Y%m%d'), 'CL_MAX'), false FROM locations
    UNION ALL
    SELECT 'complaints', coalesce(strftime(registration_date, 'CI_%Y%m'), 'CI_MAX'),
           date_trunc('month', registration_date) < TIMESTAMP '2024-02-20 10:20:00' IS TRUE
    FROM complaints
)
SELECT table_name, bucket_label, expired, count(*) FILTER (NOT expired) AS rows_kept,
       count(*) FILTER (expired) AS rows_removed
FROM labelled
GROUP BY 1, 2, 3
