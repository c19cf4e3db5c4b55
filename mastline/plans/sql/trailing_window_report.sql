-- uses: cell_activity_report
-- swaps: counted_traffic = trailing_traffic
SELECT * FROM cell_activity_report
