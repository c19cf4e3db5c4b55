-- uses: counted_calls
SELECT date_trunc('month', event_date)::TIMESTAMP AS mmonth, category, nullif(bs_type, '') AS bs_type,
       list(duration) AS durations
FROM counted_calls c LEFT JOIN cells s ON s.lac = c.lac AND s.cell_id = c.cellid
WHERE duration > 0
GROUP BY 1, 2, 3
