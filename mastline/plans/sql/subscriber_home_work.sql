-- uses: sited_traffic
WITH sightings AS (
    SELECT msisdn, site_id,
           if(hour(seen_at) NOT BETWEEN 6 AND 20, (seen_at - INTERVAL 12 HOUR)::DATE, NULL) AS night,
           if(hour(seen_at) BETWEEN 9 AND 17 AND isodow(seen_at) <= 5, seen_at::DATE, NULL) AS workday
    FROM sited_traffic WHERE msisdn IS NOT NULL AND (feed <> 'cdrs' OR rec_type IN (1, 2))
), sites AS (
    SELECT msisdn, site_id, count(DISTINCT night) AS nights, count(night) AS by_night,
           count(DISTINCT workday) AS workdays, count(workday) AS by_day
    FROM sightings GROUP BY 1, 2
)
SELECT msisdn,
       first(site_id ORDER BY nights DESC, by_night DESC, site_id) FILTER (nights > 0) AS home_site_id,
       max(nights) AS home_nights,
       first(site_id ORDER BY workdays DESC, by_day DESC, site_id) FILTER (workdays > 0) AS work_site_id,
       max(workdays) AS work_days
FROM sites
GROUP BY 1
