-- uses: switch_records
WITH calls AS (
    SELECT *, avg(dropped::INT) OVER (PARTITION BY lac, cellid) AS cell_share
    FROM (SELECT DISTINCT * FROM switch_records WHERE successful OR dropped)
)
SELECT tac, nullif(device_type, '') AS device_type, count(*) AS call_count,
       count(*) FILTER (dropped) AS drop_calls, sum(cell_share) AS expected_drops,
       drop_calls / nullif(expected_drops, 0) AS drop_ratio
FROM calls JOIN devices ON tac = left(imei, 8)
GROUP BY 1, 2
