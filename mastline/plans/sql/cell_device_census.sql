-- uses: counted_traffic
WITH latest AS (
    SELECT * FROM counted_traffic WHERE feed = 'locations'
    QUALIFY row_number() OVER (PARTITION BY report_time, msisdn ORDER BY seen_at DESC, record_id DESC) = 1
), classed AS (
    SELECT latest.*, CASE
        WHEN device_type = 'Phone' THEN 'phone'
        WHEN device_type IN ('Smartphone', 'SmartPhone', 'Mobile Phone/Feature phone') THEN 'smartphone'
        WHEN device_type IN ('USB modem', 'Modem') THEN 'modem'
        WHEN device_type IN ('WLAN Router', 'Router') THEN 'router'
        WHEN device_type IN ('Tablet', 'Network device', 'Data card', 'Laptop') THEN lower(device_type)
        ELSE 'other' END AS kind
    FROM latest LEFT JOIN devices ON tac = left(nullif(imei, ''), 8)
)
SELECT report_time, lac, cellid,
       count(*) FILTER (kind = 'phone') AS phones,
       count(*) FILTER (kind = 'smartphone') AS smartphones,
       count(*) FILTER (kind = 'modem') AS modems,
       count(*) FILTER (kind = 'router') AS routers,
       count(*) FILTER (kind = 'tablet') AS tablets,
       count(*) FILTER (kind = 'network device') AS network_devices,
       count(*) FILTER (kind = 'data card') AS data_cards,
       count(*) FILTER (kind = 'laptop') AS laptops,
       count(*) FILTER (kind = 'other') AS "others",
       count(msisdn) AS vlr_count, 0::BIGINT AS old_subs_count
FROM classed
GROUP BY report_time, lac, cellid
