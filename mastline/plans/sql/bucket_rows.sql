-- Every row of the four fact tables with its time, the start of its bucket and its label's format.
SELECT 'complaints' AS table_name, registration_date AS moment,
       date_trunc('month', registration_date)::TIMESTAMP AS bucket_start, 'CI_yyyyMM' AS form
FROM complaints
UNION ALL SELECT 'cdrs', event_date, date_trunc('day', event_date), 'CV_yyyyMMdd' FROM cdrs
UNION ALL SELECT 'sessions', open_time, date_trunc('hour', open_time), 'CD_yyyyMMdd_HH' FROM sessions
UNION ALL
SELECT 'locations', date_occurrence, time_bucket(INTERVAL 90 MINUTE, date_occurrence), 'CL_yyyyMMdd_HH_mm'
FROM locations
