WITH RECURSIVE used AS (
    SELECT DISTINCT msisdn, imei FROM locations
    WHERE regexp_full_match(msisdn, '[0-9]+') AND regexp_full_match(imei, '[0-9]{15}') AND imei <> repeat('0', 15)
), reached(msisdn, other) AS (
    SELECT msisdn, msisdn FROM used
    UNION
    SELECT reached.msisdn, b.msisdn FROM reached JOIN used a ON a.msisdn = other JOIN used b ON b.imei = a.imei
)
SELECT reached.msisdn, min(other) AS group_id, count(DISTINCT other) AS subscribers, count(DISTINCT imei) AS handsets
FROM reached JOIN used ON used.msisdn = other
GROUP BY 1
