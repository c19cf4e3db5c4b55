-- uses: sited_traffic
SELECT site_id, report_time, count(DISTINCT msisdn) AS subscribers
FROM sited_traffic WHERE feed = 'locations' AND msisdn IS NOT NULL
GROUP BY 1, 2
