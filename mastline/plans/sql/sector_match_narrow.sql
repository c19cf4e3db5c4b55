-- uses: mast_sightlines
SELECT inquiry_id, site_id, cell_id, lac, width, azimuth, 2 * avg_ms_bs_distance AS radius, distance,
       round(date_diff('second', registration_date, TIMESTAMP '2024-03-11') / 86400)::BIGINT AS age, bearing
FROM mast_sightlines JOIN cells USING (latitude, longitude)
WHERE width > 0 AND distance < 2 * avg_ms_bs_distance AND abs(bearing - azimuth) < width / 2
  AND isfinite(width + avg_ms_bs_distance)
