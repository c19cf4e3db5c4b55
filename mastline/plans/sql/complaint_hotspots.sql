-- uses: best_wide_matches
SELECT concat('SP_', b.site_id) AS sp_id, b.site_id AS site_id_agr, c.site_id AS site_id_cms, inquiry_id,
       c.latitude, c.longitude, c.registration_date, radius, distance, bearing
FROM (SELECT * FROM best_wide_matches QUALIFY e > quantile_cont(e, 0.9) OVER () * (1 + 1e-14)) b
JOIN complaints c USING (inquiry_id)
