-- uses: traffic
SELECT feed, lac, cellid, count(DISTINCT record_id) AS records, count(DISTINCT msisdn) AS subscribers,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen, lac IN (SELECT lac FROM cells) IS TRUE AS lac_known
FROM traffic t
WHERE NOT EXISTS (SELECT 1 FROM cells s WHERE s.lac = t.lac AND s.cell_id = t.cellid)
GROUP BY 1, 2, 3
