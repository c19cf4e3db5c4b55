-- Each dated feed record at a listed cell, once.
-- uses: counted_traffic
SELECT DISTINCT t.*, site_id FROM counted_traffic t JOIN cells s ON s.lac = t.lac AND s.cell_id = t.cellid
