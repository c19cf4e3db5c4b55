-- uses: complaint_intake
WITH complained AS (
    SELECT box_label, count(DISTINCT inquiry_id) AS n
    FROM grid JOIN complaint_intake
      ON lat1 < latitude AND latitude <= lat2 AND lon1 < longitude AND longitude <= lon2
    GROUP BY 1
), visited AS (
    SELECT box_label, count(DISTINCT nullif(msisdn, '')) AS n
    FROM grid
    JOIN cells s ON lat1 < latitude AND latitude <= lat2 AND lon1 < longitude AND longitude <= lon2
    JOIN locations l ON l.lac = s.lac AND l.cellid = s.cell_id
    GROUP BY 1
)
SELECT box_label, coalesce(complained.n, 0) AS complaint_count, coalesce(visited.n, 0) AS subscribers,
       1000 * complaint_count / nullif(subscribers, 0) AS per_thousand
FROM (SELECT DISTINCT box_label FROM grid WHERE box_label <> '')
LEFT JOIN complained USING (box_label)
LEFT JOIN visited USING (box_label)
