-- uses: cell_device_census, cell_data_users, cell_voice_users
WITH inventory AS (
    SELECT lac, cell_id AS cellid, site_id, nullif(bs_type, '') AS bs_type, latitude, longitude FROM cells
), reached AS (
    SELECT report_time, lac, cellid FROM cell_device_census
    UNION SELECT report_time, lac, cellid FROM cell_voice_users
    UNION SELECT report_time, lac, cellid FROM cell_data_users SEMI JOIN inventory USING (lac, cellid)
)
SELECT report_time, 'СтФ' AS branch, site_id, lac, cellid, bs_type, latitude, longitude,
       coalesce(vlr_count, 0) AS vlr_count, coalesce(data_count, 0) AS data_count,
       coalesce(voice_count, 0) AS voice_count, 0::BIGINT AS old_subs_count,
       coalesce(COLUMNS(['phones', 'smartphones', 'modems', 'routers', 'tablets', 'data_cards']), 0),
       coalesce(COLUMNS(['network_devices', 'laptops', 'others']), 0)
FROM reached
LEFT JOIN cell_device_census USING (report_time, lac, cellid)
LEFT JOIN cell_data_users USING (report_time, lac, cellid)
LEFT JOIN cell_voice_users USING (report_time, lac, cellid)
LEFT JOIN inventory USING (lac, cellid)
