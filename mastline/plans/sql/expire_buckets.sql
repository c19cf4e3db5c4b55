-- uses: partitioned_write
WITH limits AS (
    SELECT *, TIMESTAMP '2024-03-11 10:30:00' - to_days(keep_days) AS kept_from
    FROM (VALUES ('complaints', 20, INTERVAL 1 MONTH), ('cdrs', 20, INTERVAL 1 DAY), ('sessions', 30, INTERVAL 1 HOUR),
                 ('locations', 14, INTERVAL 90 MINUTE)) policies(table_name, keep_days, width)
)
SELECT table_name, bucket_label, time_bucket(width, first_time) + width <= kept_from IS TRUE AS expired,
       if(expired, row_count, 0) AS rows_to_remove, row_count AS rows_after_dry_run,
       if(expired, 0, row_count) AS rows_kept
FROM partitioned_write JOIN limits USING (table_name)
