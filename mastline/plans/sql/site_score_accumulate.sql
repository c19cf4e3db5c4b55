-- uses: sector_match_narrow, site_grid_priority
WITH dated AS (
    SELECT m.*, registration_date,
           if(registration_date < TIMESTAMP '2024-02-19', TIMESTAMP '2024-02-19', TIMESTAMP '2024-03-11') AS run
    FROM sector_match_narrow m JOIN complaints USING (inquiry_id)
), runs AS (
    SELECT run, site_id, count(*) AS inquiries,
           priority * sum(round(date_diff('second', registration_date, run) / 86400)
                          * radius / greatest(distance, 0.001)) AS e
    FROM dated LEFT JOIN site_grid_priority USING (site_id)
    GROUP BY run, site_id, priority
)
SELECT site_id, CASE WHEN a.run IS NULL THEN b.e WHEN b.run IS NULL THEN a.e ELSE a.e + b.e END AS e,
       coalesce(a.inquiries, 0) + coalesce(b.inquiries, 0) AS inquiries,
       CASE WHEN a.run IS NULL THEN 'inserted' WHEN b.run IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
FROM (SELECT * FROM runs WHERE run = TIMESTAMP '2024-02-19') a
FULL JOIN (SELECT * FROM runs WHERE run = TIMESTAMP '2024-03-11') b USING (site_id)
