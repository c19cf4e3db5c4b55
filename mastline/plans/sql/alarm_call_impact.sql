-- uses: alarm_spans, sited_calls
SELECT a.site_id, alarm_start AS start_time, alarm_stop AS stop_time, count(record_id) AS call_count,
       count(*) FILTER (dropped) AS drop_calls, count(DISTINCT msisdn) AS subscribers
FROM (SELECT DISTINCT * FROM alarm_spans WHERE site_id IS NOT NULL AND alarm_stop >= alarm_start) a
LEFT JOIN sited_calls c ON c.site_id = a.site_id AND event_date <= alarm_stop
                       AND event_date + to_seconds(greatest(duration, 0)) >= alarm_start
GROUP BY 1, 2, 3
