-- uses: bucket_rows
SELECT table_name,
       left(left(form, 3) || coalesce(strftime(bucket_start, '%Y%m%d_%H_%M'), 'MAX'), length(form)) AS bucket_label,
       count(*) AS row_count, min(moment) AS first_time, max(moment) AS last_time
FROM bucket_rows
GROUP BY 1, 2
