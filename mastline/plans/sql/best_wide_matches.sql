-- uses: sector_match_wide, site_score_asof
SELECT * FROM sector_match_wide JOIN site_score_asof USING (site_id)
QUALIFY row_number() OVER (PARTITION BY inquiry_id ORDER BY e DESC, site_id, distance, radius, bearing) = 1
