-- The rows of each feed per subscriber, per cell and in all.
-- uses: traffic
SELECT *, count(*) AS row_count
FROM (
    SELECT feed, unnest(['subscriber', 'cell', 'all']) AS key_kind,
           unnest([msisdn, lac || '-' || cellid, NULL]) AS key_value
    FROM traffic
)
GROUP BY ALL
