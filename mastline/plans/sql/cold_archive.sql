SELECT coalesce(strftime(event_date, 'CV_%Y%m%d'), 'CV_MAX') AS bucket_label,
       if(date_trunc('day', event_date) < TIMESTAMP '2024-03-04 10:20:00', 'cold', 'hot') AS tier,
       count(*) AS row_count, count(DISTINCT record_id) AS records
FROM cdrs
GROUP BY 1, 2
