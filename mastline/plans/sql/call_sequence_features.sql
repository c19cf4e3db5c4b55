-- uses: surviving_calls
SELECT subscriber, id, record_id, start_time,
       if(row_number() OVER by_id = 1, counterpart, lag(counterpart) OVER by_id) AS prev_b_num,
       if(row_number() OVER by_id = 1, 10000, began - coalesce(lag(ended) OVER by_end, ended)) AS weight,
       began AS unix_time
FROM (
    SELECT *, CASE WHEN rec_type IN (2, 11) THEN coalesce(msisdn, 'Не определен')
                   WHEN rec_type = 3 THEN number_c ELSE called_number END AS counterpart
    FROM surviving_calls
)
WINDOW by_id AS (PARTITION BY subscriber ORDER BY id), by_end AS (PARTITION BY subscriber ORDER BY ended, id)
