-- The shares of each busy enough site's location updates in the eight slots of the day.
-- uses: sited_traffic
SELECT site_id, update_count, list(share ORDER BY slot) AS profile
FROM (
    SELECT site_id, slot, count(*) AS update_count, avg((hour(seen_at) // 3 = slot)::INT) AS share
    FROM sited_traffic, range(8) slots(slot) WHERE feed = 'locations'
    GROUP BY 1, 2 HAVING count(*) >= 20
)
GROUP BY 1, 2
