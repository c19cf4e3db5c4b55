-- The switch records with empty text as null, their duration and their termination category.
SELECT
    c.* REPLACE (
        nullif(msisdn, '') AS msisdn, nullif(exchange_id, '') AS exchange_id,
        nullif(calling_number, '') AS calling_number, nullif(called_number, '') AS called_number,
        nullif(orig_calling_number, '') AS orig_calling_number,
        nullif(forwarding_number, '') AS forwarding_number,
        nullif(forwarded_to_number, '') AS forwarded_to_number,
        nullif(cause_for_termination, '') AS cause_for_termination),
    nullif(regexp_replace(calling_number, '^7', ''), '') AS national_calling,
    nullif(regexp_replace(called_number, '^7', ''), '') AS national_called,
    nullif(CASE rec_type WHEN 2 THEN called_imei WHEN 3 THEN forwarding_imei ELSE calling_imei END, '') AS imei,
    nullif(CASE rec_type WHEN 2 THEN called_imsi WHEN 3 THEN forwarding_imsi ELSE calling_imsi END, '') AS imsi,
    coalesce(mcz_duration, az_duration, 0) AS duration,
    nullif(k.category, '') AS category,
    coalesce(duration > 0 AND rec_type IN (1, 2, 3)
             AND k.category IN ('Ok', 'error_Sub', 'error_Other'), false) AS successful,
    coalesce(duration > 0 AND rec_type IN (1, 2, 3, 17)
             AND k.category IN ('error_Bss', 'error_Nss', 'error_Ext'), false) AS dropped
FROM cdrs c
LEFT JOIN clear_codes k ON k.clearcode = nullif(c.cause_for_termination, '')
