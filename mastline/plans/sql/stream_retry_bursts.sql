-- uses: counted_calls
WITH tries AS (
    SELECT DISTINCT record_id, msisdn, event_date, event_date + to_seconds(greatest(duration, 0)) AS ended
    FROM counted_calls WHERE rec_type = 17 AND msisdn IS NOT NULL
), marked AS (
    SELECT *, event_date - INTERVAL 5 SECOND > max(ended) OVER (
        PARTITION BY msisdn ORDER BY event_date, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM tries
)
SELECT msisdn, min(event_date) AS burst_start, max(ended) AS burst_end, count(*) AS attempts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msisdn ORDER BY event_date, record_id) AS burst FROM marked)
GROUP BY msisdn, burst
HAVING count(*) >= 2
