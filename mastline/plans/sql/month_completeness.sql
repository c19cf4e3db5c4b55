SELECT date_trunc('month', dday)::TIMESTAMP AS mmonth, field_name,
       count(*) FILTER (status IS DISTINCT FROM 'Ok') AS not_ok,
       count(DISTINCT dday::DATE) AS days_logged,
       bool_and(status IS NOT DISTINCT FROM 'Ok') AS is_complete
FROM (
    SELECT dday,
           unnest(['status_calls', 'status_zerocalls', 'is_stats_merged', 'is_stats_transfered']) AS field_name,
           unnest([status_calls, status_zerocalls, is_stats_merged, is_stats_transfered]) AS status
    FROM load_days WHERE dday IS NOT NULL
)
GROUP BY 1, 2
