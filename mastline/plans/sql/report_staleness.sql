-- uses: counted_traffic
WITH variants AS (
    SELECT * FROM counted_traffic, (VALUES (1), (-1)) signs(sign)
    WHERE (sign = 1 OR loaded_at <= report_time + INTERVAL 1 HOUR) AND (feed <> 'cdrs' OR rec_type IN (1, 2))
      AND (feed <> 'sessions' OR msisdn IS NOT NULL)
    QUALIFY rank() OVER (PARTITION BY sign, feed, report_time, msisdn
                         ORDER BY seen_at DESC, if(feed = 'sessions', 0, record_id) DESC) = 1
), per_cell AS (
    SELECT feed, report_time, count(DISTINCT msisdn) FILTER (sign = -1) AS reported,
           count(DISTINCT msisdn) FILTER (sign = 1) AS known
    FROM variants GROUP BY feed, report_time, lac, cellid
)
SELECT CASE feed WHEN 'locations' THEN 'location' WHEN 'sessions' THEN 'data' ELSE 'voice' END AS feed,
       report_time, sum(reported)::BIGINT AS reported, sum(known)::BIGINT AS known,
       count(*) FILTER (reported <> known) AS stale_cells
FROM per_cell
GROUP BY 1, 2
