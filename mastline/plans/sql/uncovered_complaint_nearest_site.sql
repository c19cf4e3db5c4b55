-- uses: complaint_intake, mast_sightlines
WITH assessed AS (
    SELECT inquiry_id, min((distance, site_id)) AS nearest,
           bool_or(distance < 2 * avg_ms_bs_distance AND isfinite(width + avg_ms_bs_distance)
                   AND 180 - abs(abs(bearing - azimuth) % 360 - 180) < width / 2) AS covered
    FROM mast_sightlines JOIN cells USING (latitude, longitude)
    GROUP BY inquiry_id
)
SELECT inquiry_id, nearest[2] AS site_id, nearest[1] AS distance
FROM complaint_intake LEFT JOIN assessed USING (inquiry_id)
WHERE verdict = 'ok' AND covered IS NOT TRUE
