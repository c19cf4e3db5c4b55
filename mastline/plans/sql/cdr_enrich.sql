-- uses: cdr_normalize
SELECT record_id, subscriber, coalesce(msc, unknown) AS msc, coalesce(msisdn, unknown) AS msisdn,
       start_time, start_time + to_seconds(duration) AS end_time,
       coalesce(imei, unknown) AS imei, coalesce(imsi, unknown) AS imsi,
       concat(left(marketing_name, 48), ' ', left(model_name, 30)) AS model,
       coalesce(nullif(d.band, ''), unknown) AS band,
       coalesce(thelac, 0) AS thelac, coalesce(cellid, 0) AS cellid, site_id, latitude, longitude,
       coalesce(nullif(bs_type, ''), '-') AS bs_type, coalesce(nullif(s.band, ''), '-') AS bs_band,
       nullif(category, '') AS category, coalesce(nullif(description_full, ''), 'Отсутствует') AS description_full
FROM (SELECT *, 'Не определен' AS unknown FROM cdr_normalize) n
LEFT JOIN clear_codes ON clearcode = cause_for_termination
LEFT JOIN cells s ON s.lac = n.thelac AND s.cell_id = n.cellid
LEFT JOIN devices d ON tac = left(n.imei, 8)
