-- uses: switch_records
SELECT record_id, msisdn, masked[1] AS calling_number, masked[2] AS called_number,
       masked[3] AS orig_calling_number, masked[4] AS forwarding_number, masked[5] AS forwarded_to_number
FROM (
    SELECT record_id, msisdn,
           [if(n = msisdn, n, left(n, -3) || regexp_replace(right(n, 3), '[0-9]', '*', 'g'))
            FOR n IN [calling_number, called_number, orig_calling_number, forwarding_number, forwarded_to_number]
           ] AS masked
    FROM switch_records
)
