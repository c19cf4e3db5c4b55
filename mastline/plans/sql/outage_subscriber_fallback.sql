-- uses: merged_outages, sited_traffic
WITH updates AS (
    SELECT * FROM sited_traffic WHERE feed = 'locations' AND msisdn IS NOT NULL
), exposures AS (
    SELECT o.*, u.msisdn,
           (SELECT arg_min(n.site_id, (n.seen_at, n.record_id)) FROM updates n
            WHERE n.msisdn = u.msisdn AND n.seen_at >= began AND n.seen_at < ended) AS next_site
    FROM merged_outages o JOIN updates u ON u.site_id = o.site_id
    WHERE u.seen_at < began AND u.seen_at >= began - INTERVAL 3 HOUR
      AND NOT EXISTS (SELECT 1 FROM updates l WHERE l.msisdn = u.msisdn AND l.seen_at < began
                      AND (l.seen_at, l.record_id) > (u.seen_at, u.record_id))
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, began, next_site) AS alike FROM exposures
)
SELECT site_id, began AS outage_start, ended AS outage_stop, count(*) AS exposed,
       count(*) FILTER (next_site = site_id) AS stayed, count(*) FILTER (next_site <> site_id) AS moved,
       count(*) FILTER (next_site IS NULL) AS unseen,
       arg_min(next_site, (-alike, next_site)) FILTER (next_site <> site_id) AS fallback_site_id
FROM ranked
GROUP BY 1, 2, 3
