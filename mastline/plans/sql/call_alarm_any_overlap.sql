-- uses: cdr_enrich, alarm_spans
SELECT record_id, site_id, start_time, end_time,
       if(EXISTS (
           SELECT 1 FROM alarm_spans a
           WHERE a.site_id = c.site_id AND alarm_start <= alarm_stop
             AND alarm_start <= greatest(start_time, end_time) AND alarm_stop >= least(start_time, end_time)
       ), 'Авария', 'Нет') AS alarms
FROM cdr_enrich c
