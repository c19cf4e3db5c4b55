-- uses: switch_records
SELECT * FROM switch_records
WHERE msisdn = '5000000000' AND event_date BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-02-29 23:59:59'
