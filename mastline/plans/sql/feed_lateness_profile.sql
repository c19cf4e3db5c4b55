-- uses: counted_traffic
SELECT feed, report_time, count(*) AS records, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (loaded_at > report_time + INTERVAL 1 HOUR) AS late_records,
       quantile_cont(date_diff('second', seen_at, loaded_at), 0.9) AS p90_delay,
       max(date_diff('second', seen_at, loaded_at)) AS max_delay
FROM (SELECT feed, report_time, record_id, seen_at, loaded_at, count(*) AS copies FROM counted_traffic GROUP BY ALL)
GROUP BY 1, 2
