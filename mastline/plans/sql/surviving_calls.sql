-- uses: undoubled_calls
WITH numbered AS MATERIALIZED (
    SELECT *, start_time + to_seconds(duration) AS end_time, epoch(start_time)::BIGINT AS began,
           epoch(start_time)::BIGINT + duration AS ended, coalesce(rec_type, 11) AS kind,
           row_number() OVER (PARTITION BY subscriber ORDER BY start_time, rec_type NULLS LAST, record_id) AS id
    FROM undoubled_calls
), neighboured AS (
    SELECT *, coalesce(lag(ended) OVER (PARTITION BY subscriber ORDER BY ended, id), ended) AS last_end,
           coalesce(lead(began) OVER (PARTITION BY subscriber ORDER BY id), began) AS next_start,
           id = min(id) OVER (PARTITION BY subscriber, start_time) AS leads_its_second
    FROM numbered
), assessed AS (
    SELECT *,
           leads_its_second
               AND NOT (kind IN (11, 12, 17) AND began - last_end <= 5)
               AND NOT (kind IN (11, 12) AND duration < 5 AND next_start - ended <= 2)
               AND NOT (kind IN (11, 12) AND duration > 5 AND next_start - began <= 5) AS ordinary,
           kind NOT IN (11, 12) AND next_start >= ended AS may_open
    FROM neighboured
)
SELECT * FROM assessed
QUALIFY ordinary OR id = min(id) FILTER (ordinary OR may_open) OVER (PARTITION BY subscriber)
