WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), numbered AS (
    SELECT source, doc_id, item_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT row_number() OVER () AS source, * FROM split)
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, n_words, place,
           list(word) OVER (
               PARTITION BY source ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS run
    FROM numbered
), windows AS (
    SELECT DISTINCT item_id, run FROM runs WHERE doc_id IS NULL AND len(run) = least(n_words, 13)
), stretches AS (
    SELECT doc_id, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(run) >= width
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM stretches JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
