-- uses: sector_match_narrow, site_grid_priority
SELECT site_id, priority * sum(age * radius / greatest(distance, 0.001)) AS e, count(*) AS inquiries
FROM sector_match_narrow LEFT JOIN site_grid_priority USING (site_id)
GROUP BY site_id, priority
