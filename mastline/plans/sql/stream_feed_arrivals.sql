-- uses: traffic
SELECT feed, date_trunc('hour', loaded_at) AS loaded_hour, count(*) AS records,
       count(*) FILTER (loaded_at > report_time + INTERVAL 1 HOUR) AS late_records
FROM traffic
GROUP BY 1, 2
