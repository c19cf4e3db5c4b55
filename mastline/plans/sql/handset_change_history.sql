SELECT msisdn, row_number() OVER w AS period_no, imei, nullif(device_type, '') AS device_type,
       date_occurrence AS valid_from, lead(date_occurrence) OVER w AS valid_to
FROM (
    SELECT * FROM locations
    WHERE msisdn <> '' AND date_occurrence IS NOT NULL
      AND regexp_full_match(imei, '[0-9]{15}') AND imei <> repeat('0', 15)
    QUALIFY imei IS DISTINCT FROM lag(imei) OVER (PARTITION BY msisdn ORDER BY date_occurrence, record_id)
)
LEFT JOIN devices ON tac = left(imei, 8)
WINDOW w AS (PARTITION BY msisdn ORDER BY date_occurrence, record_id)
