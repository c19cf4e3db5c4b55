-- uses: cell_activity_report
SELECT report_time, rollup_level,
       CASE WHEN rollup_level = 'site' THEN site_id END AS site_id,
       CASE WHEN rollup_level = 'technology' THEN bs_type END AS bs_type,
       count(*) AS cell_count, sum(vlr_count)::BIGINT AS vlr_count, sum(data_count)::BIGINT AS data_count,
       sum(voice_count)::BIGINT AS voice_count, sum(smartphones)::BIGINT AS smartphones
FROM cell_activity_report, (VALUES ('site'), ('technology'), ('network')) levels(rollup_level)
GROUP BY 1, 2, 3, 4
