-- uses: counted_calls
SELECT o.record_id, i.record_id AS callee_record_id,
       date_diff('second', o.event_date, i.event_date) AS offset_seconds,
       i.lac AS callee_lac, i.cellid AS callee_cellid
FROM (SELECT * FROM counted_calls WHERE rec_type = 1 AND msisdn IS NOT NULL) o
LEFT JOIN (SELECT * FROM counted_calls WHERE rec_type = 2) i
       ON i.msisdn = o.national_called AND i.national_calling = o.msisdn
      AND i.event_date BETWEEN o.event_date - INTERVAL 5 SECOND AND o.event_date + INTERVAL 5 SECOND
QUALIFY row_number() OVER (PARTITION BY o.record_id ORDER BY abs(offset_seconds), i.record_id) = 1
