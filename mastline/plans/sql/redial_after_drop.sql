-- uses: counted_calls
WITH calls AS (
    SELECT DISTINCT record_id, msisdn, event_date, event_date + to_seconds(duration) AS end_time, dropped,
           if(rec_type = 1, national_called, national_calling) AS counterpart
    FROM counted_calls WHERE rec_type IN (1, 2) AND msisdn IS NOT NULL
)
SELECT d.record_id, d.msisdn, d.end_time, r.record_id AS redial_record_id,
       date_diff('second', d.end_time, r.event_date) AS gap_seconds
FROM (SELECT * FROM calls WHERE dropped) d
LEFT JOIN calls r ON r.msisdn = d.msisdn AND r.counterpart = d.counterpart
                 AND r.event_date BETWEEN d.end_time AND d.end_time + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY d.record_id ORDER BY r.event_date, r.record_id) = 1
