-- Every place of a document is compared with the benchmark's windows, at each width that those have.
WITH split AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        row_number() OVER () AS text_id
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT DISTINCT item_id, run FROM runs WHERE doc_id IS NULL AND (len(run) = 10 OR place = 1)
), candidates AS (
    SELECT doc_id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width
    FROM runs
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(windows.run))) AS hit
    FROM candidates JOIN windows ON candidates.run[1 : width] = windows.run
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
