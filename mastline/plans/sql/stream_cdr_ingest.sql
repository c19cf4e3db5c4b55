-- uses: switch_records
SELECT coalesce(strftime(event_date, 'CV_%Y%m%d'), 'CV_MAX') AS bucket_label, exchange_id, count(*) AS row_count,
       sum(duration)::BIGINT AS total_duration, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM switch_records)
GROUP BY 1, 2
