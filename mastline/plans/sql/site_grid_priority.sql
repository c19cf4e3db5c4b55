SELECT site_id, coalesce(max(if(lat1 IS NULL, NULL, coalesce(color_priority, 0))), 0) AS priority
FROM cells
LEFT JOIN grid ON lat1 < latitude AND latitude <= lat2 AND lon1 < longitude AND longitude <= lon2
WHERE length(site_id::VARCHAR) < 6
GROUP BY site_id
