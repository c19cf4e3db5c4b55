-- uses: merged_outages
WITH site_days AS (
    SELECT DISTINCT site_id, midnight, midnight + INTERVAL 1 DAY AS next_midnight
    FROM cells, generate_series(TIMESTAMP '2024-01-22', TIMESTAMP '2024-03-10', INTERVAL 1 DAY) days(midnight)
)
SELECT d.site_id, midnight::DATE AS report_day, count(began) AS outages,
       coalesce(sum(date_diff('second', greatest(began, midnight), least(ended, next_midnight)))
                FILTER (began IS NOT NULL), 0)::BIGINT AS outage_seconds,
       1 - outage_seconds / 86400 AS availability
FROM site_days d LEFT JOIN merged_outages m
  ON m.site_id = d.site_id AND began < next_midnight AND ended > midnight
GROUP BY 1, 2
