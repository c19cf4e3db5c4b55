-- The rows of the three feeds, each with the end of its three-hour window.
SELECT *, date_trunc('day', seen_at) + to_hours(hour(seen_at) // 3 * 3 + 3) AS report_time
FROM (
    SELECT 'locations' AS feed, record_id, nullif(msisdn, '') AS msisdn, lac, cellid,
           date_occurrence AS seen_at, loaded_at, imei, NULL::INT AS rec_type
    FROM locations
    UNION ALL
    SELECT 'sessions', record_id, nullif(msisdn, ''), lac, cellid, open_time, loaded_at, NULL, NULL FROM sessions
    UNION ALL
    SELECT 'cdrs', record_id, nullif(msisdn, ''), lac, cellid, event_date, loaded_at, NULL, rec_type FROM cdrs
)
