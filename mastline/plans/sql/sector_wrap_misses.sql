-- uses: mast_sightlines
SELECT site_id, lac, cell_id, count(*) AS covered, count(*) FILTER (abs(bearing - azimuth) >= width / 2) AS missed
FROM mast_sightlines JOIN cells USING (latitude, longitude)
WHERE distance < 2 * avg_ms_bs_distance AND 180 - abs(abs(bearing - azimuth) % 360 - 180) < width / 2
  AND isfinite(width + avg_ms_bs_distance)
GROUP BY 1, 2, 3
HAVING missed > 0
