WITH assessed AS (
    SELECT *, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon,
           CASE WHEN coalesce(latitude, '') = '' OR coalesce(longitude, '') = '' THEN 'missing'
                WHEN NOT (regexp_full_match(latitude, form) AND regexp_full_match(longitude, form))
                    THEN 'not_numeric'
                WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 'ok'
                ELSE 'out_of_range' END AS verdict
    FROM (SELECT *, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS form FROM complaints)
)
SELECT inquiry_id, verdict, if(verdict = 'ok', lat, NULL) AS latitude, if(verdict = 'ok', lon, NULL) AS longitude,
       registration_date
FROM assessed
