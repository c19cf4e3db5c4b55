-- The alarms with whichever stop is known.
SELECT site_id, alarm_time_start AS alarm_start, coalesce(alarm_time_stop, prdv_time_stop_webmap) AS alarm_stop
FROM alarms
