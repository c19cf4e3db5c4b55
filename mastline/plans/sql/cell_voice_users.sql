-- uses: counted_traffic
SELECT report_time, lac, cellid, count(msisdn) AS voice_count
FROM (
    SELECT * FROM counted_traffic WHERE feed = 'cdrs' AND rec_type IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY report_time, msisdn ORDER BY seen_at DESC, record_id DESC) = 1
)
GROUP BY ALL
