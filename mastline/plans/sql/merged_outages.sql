-- Each site's alarms, merged where they overlap or touch.
-- uses: alarm_spans
WITH spans AS (
    SELECT DISTINCT * FROM alarm_spans WHERE alarm_stop > alarm_start
), openings AS (
    SELECT DISTINCT site_id, alarm_start AS began FROM spans a
    WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.site_id = a.site_id
                      AND b.alarm_start < a.alarm_start AND b.alarm_stop >= a.alarm_start)
), closings AS (
    SELECT site_id, alarm_stop FROM spans a
    WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.site_id = a.site_id
                      AND b.alarm_start <= a.alarm_stop AND b.alarm_stop > a.alarm_stop)
)
SELECT site_id, began, min(alarm_stop) AS ended FROM openings JOIN closings USING (site_id)
WHERE alarm_stop > began GROUP BY 1, 2
