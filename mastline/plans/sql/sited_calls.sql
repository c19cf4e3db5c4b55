-- Each dated switch record at a listed cell, once.
-- uses: counted_calls
SELECT DISTINCT c.*, site_id FROM counted_calls c JOIN cells s ON s.lac = c.lac AND s.cell_id = c.cellid
