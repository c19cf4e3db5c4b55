-- Each subscriber with a handset, whether the latest one is a phone, and the split that this puts them in.
SELECT msisdn,
       nullif(device_type, '') IN ('Phone', 'Smartphone', 'SmartPhone', 'Mobile Phone/Feature phone') AS is_phone,
       CASE WHEN is_phone IS NULL THEN 'unknown' WHEN right(msisdn, 1) IN ('0', '1') THEN 'test'
            ELSE 'train' END AS data_split
FROM locations LEFT JOIN devices ON tac = left(imei, 8)
WHERE msisdn <> '' AND imei <> '' AND date_occurrence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY date_occurrence DESC, record_id DESC) = 1
