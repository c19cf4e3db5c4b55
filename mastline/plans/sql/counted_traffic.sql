-- uses: traffic
SELECT * FROM traffic WHERE seen_at IS NOT NULL
