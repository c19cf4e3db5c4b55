-- uses: cdr_enrich, alarm_spans
SELECT record_id, site_id, start_time, end_time,
       if(EXISTS (
           SELECT 1 FROM alarm_spans a
           WHERE a.site_id = c.site_id
             AND (start_time BETWEEN alarm_start AND alarm_stop OR end_time BETWEEN alarm_start AND alarm_stop)
       ), 'Авария', 'Нет') AS alarms
FROM cdr_enrich c
