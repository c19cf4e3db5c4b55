WITH checked(table_name, column_name) AS (
    VALUES ('cdrs', 'msisdn'), ('cdrs', 'calling_number'), ('cdrs', 'called_number'), ('locations', 'msisdn'),
           ('locations', 'imei'), ('complaints', 'latitude'), ('complaints', 'longitude')
), texts(table_name, column_name, text) AS (
    SELECT 'cdrs', 'msisdn', msisdn FROM cdrs
    UNION ALL SELECT 'cdrs', 'calling_number', calling_number FROM cdrs
    UNION ALL SELECT 'cdrs', 'called_number', called_number FROM cdrs
    UNION ALL SELECT 'locations', 'msisdn', msisdn FROM locations
    UNION ALL SELECT 'locations', 'imei', imei FROM locations
    UNION ALL SELECT 'complaints', 'latitude', latitude FROM complaints
    UNION ALL SELECT 'complaints', 'longitude', longitude FROM complaints
), assessed AS (
    SELECT *, coalesce(text, '') = '' AS missing,
           regexp_full_match(coalesce(text, ''), '| *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS passes
    FROM texts
)
SELECT table_name, column_name, count(*) FILTER (passes) AS y_count, count(*) FILTER (NOT passes) AS n_count,
       count(*) FILTER (missing) AS null_count
FROM checked LEFT JOIN assessed USING (table_name, column_name)
GROUP BY 1, 2
