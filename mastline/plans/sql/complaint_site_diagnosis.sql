-- uses: complaint_clusters, alarm_spans, monthly_call_quality
WITH clustered AS (
    SELECT site_id_agr AS site_id, count(*) AS complaint_count,
           count(*) FILTER (site_id_cms = site_id_agr) AS desk_agrees, count(*) FILTER (in_alarm) AS during_alarm
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM alarm_spans WHERE site_id = site_id_agr
                          AND registration_date BETWEEN alarm_start AND alarm_stop) AS in_alarm
        FROM complaint_clusters WHERE site_id_agr IS NOT NULL
    )
    GROUP BY 1
), calls AS (
    SELECT site_id, sum(succ_calls)::BIGINT AS succeeded, sum(drop_calls)::BIGINT AS dropped
    FROM monthly_call_quality q JOIN cells s ON s.lac = q.lac AND s.cell_id = q.cellid
    GROUP BY 1
)
SELECT c.*, coalesce(succeeded, 0) AS succ_calls, coalesce(dropped, 0) AS drop_calls,
       dropped / nullif(succeeded + dropped, 0) AS drop_rate,
       (SELECT count(DISTINCT problem_index) FROM site_problems WHERE site = c.site_id) AS known_problems
FROM clustered c LEFT JOIN calls USING (site_id)
