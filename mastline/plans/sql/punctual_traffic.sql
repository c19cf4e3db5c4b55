-- uses: traffic
SELECT * FROM traffic WHERE loaded_at <= report_time + INTERVAL 1 HOUR
