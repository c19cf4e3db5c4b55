-- uses: surviving_calls
SELECT date_trunc('month', start_time)::TIMESTAMP AS mmonth, subscriber, id, start_time, rec_type, duration,
       masked[1] AS caller, masked[2] AS called_number, masked[3] AS number_c
FROM (
    SELECT *, [if(n = subscriber, n, left(n, -3) || regexp_replace(right(n, 3), '[0-9]', '*', 'g'))
               FOR n IN [msisdn, called_number, number_c]] AS masked
    FROM surviving_calls
)
