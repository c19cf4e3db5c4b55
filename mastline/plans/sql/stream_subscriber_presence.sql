-- uses: counted_traffic
SELECT msisdn, seen_at, lac, cellid, feed
FROM counted_traffic
WHERE msisdn IS NOT NULL AND lac IS NOT NULL AND cellid IS NOT NULL AND (feed <> 'cdrs' OR rec_type IN (1, 2))
QUALIFY row_number() OVER (
    PARTITION BY msisdn ORDER BY seen_at DESC, feed <> 'locations', feed <> 'sessions', record_id DESC) = 1
