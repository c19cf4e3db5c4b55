-- uses: chosen_records
SELECT record_id, r.msisdn AS subscriber, exchange_id AS msc,
       if(rec_type IS NULL OR rec_type = 3, coalesce(orig_calling_number, r.msisdn), national_calling) AS msisdn,
       rec_type, event_date AS start_time, imei, imsi, duration,
       if(rec_type IS NULL OR rec_type = 3, forwarding_number, national_called) AS called_number,
       if(rec_type = 3, forwarded_to_number, '-') AS number_c, cause_for_termination,
       coalesce(lac, if(forwarding_first_lac = 65535, 0, forwarding_first_lac)) AS thelac,
       coalesce(cellid, if(forwarding_first_ci = 65535, 0, forwarding_first_ci)) AS cellid,
       calling_subs_first_lac AS first_lac, calling_subs_first_ci AS first_cellid
FROM chosen_records r
