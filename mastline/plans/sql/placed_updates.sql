-- Each location update with a subscriber, a time and a cell, once.
-- uses: counted_traffic
SELECT DISTINCT * FROM counted_traffic
WHERE feed = 'locations' AND msisdn IS NOT NULL AND lac IS NOT NULL AND cellid IS NOT NULL
