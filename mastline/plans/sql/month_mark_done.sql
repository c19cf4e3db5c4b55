SELECT * REPLACE (if(strftime(dday, '%Y-%m') = '2024-02', 'Ok', is_stats_merged) AS is_stats_merged)
FROM load_days
