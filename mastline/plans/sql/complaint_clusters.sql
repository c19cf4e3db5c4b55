-- uses: sector_match_narrow, site_score_weighted
SELECT concat('SP_', site_id_agr) AS sp_id, site_id_agr, site_id AS site_id_cms, inquiry_id,
       nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude, registration_date
FROM complaints
LEFT JOIN (
    SELECT inquiry_id, first(site_id ORDER BY e DESC NULLS FIRST, site_id) AS site_id_agr
    FROM sector_match_narrow JOIN site_score_weighted USING (site_id)
    GROUP BY inquiry_id
) USING (inquiry_id)
