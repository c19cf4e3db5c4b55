-- uses: cdr_enrich
WITH firsts AS (
    SELECT site, problem_index, nullif(problem_desc_short, '') AS brief, nullif(problem_desc, '') AS detail
    FROM site_problems WHERE site IS NOT NULL OR problem_index = 0
    QUALIFY row_number() OVER (
        PARTITION BY site ORDER BY problem_index NULLS LAST, brief NULLS LAST, detail NULLS LAST) = 1
), calls AS (
    SELECT record_id, site_id, if(site_id IN (SELECT site FROM firsts), site_id, NULL) AS listed_site
    FROM cdr_enrich
)
SELECT record_id, site_id, problem_index, coalesce(brief, '-') AS problem_desc_short, detail AS problem_desc
FROM calls LEFT JOIN firsts ON site IS NOT DISTINCT FROM listed_site
