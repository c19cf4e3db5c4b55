-- uses: sited_traffic
SELECT site_id, time_span, count(DISTINCT msisdn) AS subscribers
FROM (
    SELECT *, unnest([strftime(seen_at, '%Y-%m-%d'), strftime(seen_at, '%Y-%m'), 'all']) AS time_span
    FROM sited_traffic WHERE msisdn IS NOT NULL
)
GROUP BY 1, 2
