-- uses: counted_calls
SELECT date_trunc('month', event_date)::TIMESTAMP AS mmonth, msisdn, cellid, lac,
       count(msisdn) FILTER (successful) AS succ_calls,
       count(msisdn) FILTER (dropped) AS drop_calls,
       if(bool_or(duration = 0), count(msisdn) FILTER (duration = 0), NULL) AS zero_calls
FROM counted_calls
WHERE successful OR dropped OR duration = 0
GROUP BY 1, 2, 3, 4
