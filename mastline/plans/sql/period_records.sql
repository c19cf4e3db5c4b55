-- uses: switch_records
SELECT * FROM switch_records WHERE event_date BETWEEN TIMESTAMP '2024-01-22' AND TIMESTAMP '2024-03-11'
