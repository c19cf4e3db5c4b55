-- uses: placed_updates
WITH marked AS (
    SELECT *, (lac = lag(lac) OVER w AND cellid = lag(cellid) OVER w
               AND seen_at <= lag(seen_at) OVER w + INTERVAL 3 HOUR) IS NOT TRUE AS begins
    FROM placed_updates WINDOW w AS (PARTITION BY msisdn ORDER BY seen_at, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY msisdn ORDER BY seen_at, record_id) AS stay_no FROM marked
)
SELECT msisdn, stay_no, lac, cellid, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS update_count
FROM numbered
GROUP BY 1, 2, 3, 4
