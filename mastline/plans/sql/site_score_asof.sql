-- uses: sector_match_wide
SELECT site_id, sum(points ORDER BY points) AS e, count(*) AS inquiries
FROM (
    SELECT site_id, (round(date_diff('second', registration_date, TIMESTAMP '2024-03-11') / 86400) + 1)
                    * radius / greatest(distance, 0.001) AS points
    FROM sector_match_wide
    QUALIFY row_number() OVER (PARTITION BY site_id, inquiry_id ORDER BY radius, distance) = 1
)
GROUP BY site_id
