-- uses: traffic, counted_calls, call_alarm_overlap
WITH records AS (
    SELECT DISTINCT feed, t.record_id, t.msisdn, seen_at::DATE AS report_day, s.site_id,
           successful, dropped, duration, o.alarms
    FROM traffic t
    LEFT JOIN cells s ON s.lac = t.lac AND s.cell_id = t.cellid
    LEFT JOIN counted_calls c ON c.record_id = if(feed = 'cdrs', t.record_id, NULL)
    LEFT JOIN call_alarm_overlap o ON o.record_id = c.record_id
    WHERE t.msisdn IS NOT NULL AND seen_at IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY msisdn, report_day, site_id) AS at_site FROM records
)
SELECT msisdn, report_day, count(*) FILTER (successful) AS succ_calls, count(*) FILTER (dropped) AS drop_calls,
       count(*) FILTER (duration = 0) AS zero_calls, count(*) FILTER (ranked.alarms = 'Авария') AS outage_calls,
       count(*) FILTER (feed = 'sessions') AS data_sessions, count(*) FILTER (feed = 'locations') AS location_updates,
       count(DISTINCT site_id) AS sites_seen,
       first(site_id ORDER BY at_site DESC, site_id) FILTER (site_id IS NOT NULL) AS main_site_id
FROM ranked
GROUP BY 1, 2
