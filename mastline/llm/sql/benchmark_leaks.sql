WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)
    WHERE id IS NOT NULL
), shingles AS (
    SELECT DISTINCT kind, id, unnest([words[n : n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE kind = 'item'
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE kind = 'document'
GROUP BY 1, 2, 3
HAVING 100 * count(*) >= 80 * n_shingles
