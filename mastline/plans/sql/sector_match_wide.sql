-- uses: mast_sightlines
SELECT inquiry_id, site_id, lac, cell_id, least(2 * avg_ms_bs_distance, 4) AS radius, distance,
       registration_date, bearing
FROM mast_sightlines JOIN cells USING (latitude, longitude)
WHERE registration_date >= TIMESTAMP '2024-01-22' AND registration_date < TIMESTAMP '2024-03-11'
  AND distance <= 4 AND distance <= 2 * avg_ms_bs_distance
  AND abs((bearing - azimuth + 180) % 360 - 180) <= width AND isfinite(width + avg_ms_bs_distance)
