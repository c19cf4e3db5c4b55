-- uses: site_score_weighted
SELECT * FROM site_score_weighted
