-- uses: sited_calls, alarm_spans
SELECT DISTINCT record_id, site_id, event_date, alarm_start, alarm_stop
FROM sited_calls JOIN alarm_spans USING (site_id)
WHERE event_date BETWEEN alarm_start AND alarm_stop
   OR event_date + to_seconds(duration) BETWEEN alarm_start AND alarm_stop
