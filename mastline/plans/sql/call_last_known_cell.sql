SELECT c.record_id, l.lac AS known_lac, l.cellid AS known_cellid,
       date_diff('second', date_occurrence, event_date) AS age_seconds
FROM (SELECT * FROM cdrs WHERE lac IS NULL OR cellid IS NULL) c
LEFT JOIN (SELECT * FROM locations WHERE msisdn <> '' AND lac IS NOT NULL AND cellid IS NOT NULL) l
       ON l.msisdn = c.msisdn AND date_occurrence BETWEEN event_date - INTERVAL 3 HOUR AND event_date
QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY date_occurrence DESC, l.record_id DESC) = 1
