-- The connected outgoing and incoming calls, with their site and whether they dropped.
-- uses: counted_calls
SELECT DISTINCT record_id, event_date, dropped, site_id
FROM counted_calls c LEFT JOIN cells s ON s.lac = c.lac AND s.cell_id = c.cellid
WHERE rec_type IN (1, 2) AND (successful OR dropped)
