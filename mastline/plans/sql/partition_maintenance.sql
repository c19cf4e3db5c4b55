-- uses: partition_coverage
SELECT table_name, bucket_label, fate AS bucket_state, row_count AS rows_before,
       if(fate = 'dropped', 0, row_count) AS rows_after
FROM (
    SELECT *, CASE WHEN bucket_start < TIMESTAMP '2024-03-11 10:20:00' - to_days(keep_days) THEN 'dropped'
                   WHEN bucket_start < TIMESTAMP '2024-03-11 10:20:00' - to_days(move_days) THEN 'cold'
                   WHEN row_count = 0 THEN 'added' ELSE 'hot' END AS fate
    FROM partition_coverage
    JOIN (VALUES ('cdrs', 30, 7), ('sessions', 20, NULL), ('complaints', NULL, 30))
         policies(table_name, keep_days, move_days) USING (table_name)
)
