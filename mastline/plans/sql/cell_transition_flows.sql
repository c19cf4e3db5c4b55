-- uses: placed_updates
WITH latest AS (
    SELECT * FROM placed_updates
    QUALIFY row_number() OVER (PARTITION BY report_time, msisdn ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT hour(a.report_time)::INT AS window_hour, a.lac AS from_lac, a.cellid AS from_cellid,
       b.lac AS to_lac, b.cellid AS to_cellid, count(*) AS moves, count(DISTINCT a.msisdn) AS subscribers
FROM latest a JOIN latest b ON b.msisdn = a.msisdn AND b.report_time = a.report_time + INTERVAL 3 HOUR
WHERE a.lac <> b.lac OR a.cellid <> b.cellid
GROUP BY 1, 2, 3, 4, 5
