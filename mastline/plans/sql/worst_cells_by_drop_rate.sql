-- uses: counted_calls
WITH totals AS (
    SELECT date_trunc('month', event_date)::TIMESTAMP AS mmonth, nullif(bs_type, '') AS bs_type,
           site_id, c.lac, cellid,
           count(*) FILTER (successful) AS succ_calls, count(*) FILTER (dropped) AS drop_calls,
           count(*) FILTER (dropped) / count(*) AS drop_rate,
           count(DISTINCT msisdn) FILTER (dropped) AS affected_subscribers
    FROM counted_calls c JOIN cells s ON s.lac = c.lac AND s.cell_id = c.cellid
    WHERE (successful OR dropped) AND msisdn IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 10
)
SELECT mmonth, bs_type,
       (row_number() OVER (PARTITION BY mmonth, bs_type
                           ORDER BY drop_rate DESC, drop_calls DESC, lac, cellid))::INT AS drop_rank,
       * EXCLUDE (mmonth, bs_type)
FROM totals
QUALIFY drop_rank <= 20
