-- uses: bucket_rows
WITH calendars(table_name, form, step, opening, horizon) AS (
    VALUES ('complaints', 'CI_yyyyMM', INTERVAL 1 MONTH, TIMESTAMP '2024-04-01', TIMESTAMP '2024-03-14'),
           ('cdrs', 'CV_yyyyMMdd', INTERVAL 1 DAY, TIMESTAMP '2024-03-12', TIMESTAMP '2024-03-14'),
           ('sessions', 'CD_yyyyMMdd_HH', INTERVAL 1 HOUR,
            TIMESTAMP '2024-03-11 11:00:00', TIMESTAMP '2024-03-14 10:00:00'),
           ('locations', 'CL_yyyyMMdd_HH_mm', INTERVAL 90 MINUTE,
            TIMESTAMP '2024-03-11 10:30:00', TIMESTAMP '2024-03-14 10:00:00')
), buckets AS (
    SELECT table_name, form, bucket_start, 'present' AS bucket_state, count(*) AS row_count
    FROM bucket_rows GROUP BY 1, 2, 3
    UNION ALL
    SELECT table_name, form, unnest(generate_series(coalesce(newest + step, opening), horizon, step)), 'to_add', 0
    FROM calendars
    LEFT JOIN (SELECT table_name, max(bucket_start) AS newest FROM bucket_rows GROUP BY 1) USING (table_name)
)
SELECT table_name,
       left(left(form, 3) || coalesce(strftime(bucket_start, '%Y%m%d_%H_%M'), 'MAX'), length(form)) AS bucket_label,
       bucket_start, bucket_state, row_count
FROM buckets
