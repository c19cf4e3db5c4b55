-- uses: sited_calls
SELECT site_id, date_trunc('hour', event_date) + to_hours(later) AS window_end, count(*) AS call_count,
       count(*) FILTER (dropped) AS drop_calls, drop_calls / call_count AS drop_rate
FROM sited_calls, range(1, 4) hours(later)
WHERE successful OR dropped
GROUP BY 1, 2
HAVING drop_calls >= 3 AND 5 * drop_calls >= call_count
