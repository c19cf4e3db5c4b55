-- uses: counted_calls
WITH calls AS (
    SELECT *, date_trunc('month', event_date)::TIMESTAMP AS mmonth FROM counted_calls
    WHERE (successful OR dropped) AND msisdn IS NOT NULL
), monthly AS (
    SELECT mmonth, msisdn, count(*) FILTER (successful) AS succ_calls, count(*) FILTER (dropped) AS drop_calls,
           count(*) FILTER (dropped) / count(*) AS drop_rate
    FROM calls GROUP BY 1, 2
), worst AS (
    SELECT mmonth, msisdn, lac, cellid FROM calls WHERE dropped AND lac IS NOT NULL AND cellid IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY mmonth, msisdn ORDER BY count(*) DESC, lac, cellid) = 1
)
SELECT m.*, p.drop_rate AS prev_drop_rate, w.lac AS worst_lac, w.cellid AS worst_cellid
FROM monthly m
LEFT JOIN monthly p ON p.msisdn = m.msisdn AND p.mmonth = m.mmonth - INTERVAL 1 MONTH
LEFT JOIN worst w ON w.msisdn = m.msisdn AND w.mmonth = m.mmonth
