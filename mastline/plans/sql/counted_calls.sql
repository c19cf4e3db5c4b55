-- uses: switch_records
SELECT * FROM switch_records WHERE event_date IS NOT NULL
