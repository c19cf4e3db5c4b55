-- uses: switch_records
SELECT * FROM switch_records
