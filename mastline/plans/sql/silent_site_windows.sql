-- uses: counted_traffic, alarm_spans
WITH active AS (
    SELECT DISTINCT site_id, report_time
    FROM counted_traffic t JOIN cells s ON s.lac = t.lac AND s.cell_id = t.cellid WHERE feed = 'locations'
), usual AS (
    SELECT site_id, report_time + to_days(later::INT) AS report_time, count(*) AS active_days
    FROM active, range(1, 8) days(later) GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT u.*, EXISTS (
    SELECT 1 FROM alarm_spans a WHERE a.site_id = u.site_id AND alarm_start < u.report_time
    AND alarm_stop >= alarm_start AND alarm_stop >= u.report_time - INTERVAL 3 HOUR
) AS has_alarm
FROM usual u ANTI JOIN active USING (site_id, report_time)
WHERE report_time <= TIMESTAMP '2024-03-11'
