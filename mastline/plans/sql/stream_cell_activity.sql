-- uses: cell_activity_report
-- swaps: counted_traffic = punctual_traffic
SELECT * FROM cell_activity_report
