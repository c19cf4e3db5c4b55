-- uses: traffic
WITH nights(as_of, night_before, loaded_until) AS (
    VALUES (TIMESTAMP '2024-03-08 02:00:00', TIMESTAMP '0100-01-01', TIMESTAMP '2024-03-08 02:00:00'),
           (TIMESTAMP '2024-03-09 02:00:00', TIMESTAMP '2024-03-08 02:00:00', TIMESTAMP '2024-03-09 02:00:00'),
           (TIMESTAMP '2024-03-12 02:00:00', TIMESTAMP '2024-03-09 02:00:00', TIMESTAMP '9999-12-31')
), policies(feed, prefix, keep_days, move_days, cold_location) AS (
    VALUES ('cdrs', 'CV_', 20, 7, 'voice_archive'), ('sessions', 'CD_', 10, 3, 'data_archive'),
           ('locations', 'CL_', 14, NULL, NULL)
), present AS (
    SELECT as_of, feed, prefix || coalesce(strftime(seen_at, '%Y%m%d'), 'MAX') AS bucket_label, cold_location,
           loaded_at >= night_before AS is_new,
           seen_at::DATE < as_of - to_days(keep_days) IS TRUE AS goes,
           seen_at::DATE < as_of - to_days(move_days) IS TRUE AS is_cold,
           seen_at::DATE < night_before - to_days(move_days) IS TRUE AND NOT is_new AS was_cold
    FROM traffic JOIN policies USING (feed), nights
    WHERE loaded_at < loaded_until
      AND (loaded_at >= night_before OR seen_at::DATE < night_before - to_days(keep_days) IS NOT TRUE)
)
SELECT as_of, feed AS table_name, bucket_label, count(*) FILTER (is_new) AS rows_loaded,
       count(*) FILTER (goes) AS rows_dropped, count(*) FILTER (is_cold AND NOT was_cold AND NOT goes) AS rows_moved,
       count(*) FILTER (NOT goes) AS rows_stored,
       any_value(CASE WHEN goes THEN NULL WHEN is_cold THEN cold_location ELSE 'hot' END) AS stored_in
FROM present
GROUP BY 1, 2, 3
