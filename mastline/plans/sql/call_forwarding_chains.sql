-- uses: counted_calls
WITH RECURSIVE rules AS (
    SELECT msisdn, regexp_replace(forwarded_to_number, '^7', '') AS next_number
    FROM counted_calls WHERE rec_type = 3 AND msisdn IS NOT NULL AND forwarded_to_number <> '7'
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY event_date DESC, record_id DESC) = 1
), reached(msisdn, number) AS (
    SELECT msisdn, next_number FROM rules
    UNION
    SELECT reached.msisdn, rules.next_number FROM reached JOIN rules ON rules.msisdn = reached.number
), walks AS (
    SELECT reached.msisdn, count(*) AS numbers, max(number) FILTER (rules.msisdn IS NULL) AS final_number
    FROM reached LEFT JOIN rules ON rules.msisdn = reached.number GROUP BY 1
)
SELECT msisdn, next_number, final_number, if(final_number IS NULL, NULL, numbers) AS hops,
       final_number IS NULL AS in_loop
FROM rules JOIN walks USING (msisdn)
