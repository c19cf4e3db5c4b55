-- uses: counted_traffic
WITH latest AS (
    SELECT * FROM counted_traffic WHERE feed = 'locations' AND msisdn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_time, msisdn ORDER BY seen_at DESC, record_id DESC) = 1
), loads AS (
    SELECT seen_at::DATE AS report_day, report_time, lac, cellid, count(*) AS subscribers
    FROM latest WHERE lac IS NOT NULL AND cellid IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT report_day, lac, cellid, first(report_time ORDER BY subscribers DESC, report_time) AS peak_time,
           max(subscribers) AS peak_count, sum(subscribers) / 8 AS mean_count
    FROM loads GROUP BY ALL
)
SELECT d.*, (SELECT max(peak_count) FROM daily w WHERE w.lac = d.lac AND w.cellid = d.cellid
             AND w.report_day BETWEEN d.report_day - 6 AND d.report_day) AS week_peak
FROM daily d
