WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, row_number() OVER () AS text_no,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT *, list(word) OVER (along ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, item_id, text_no, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM texts
    )
    WINDOW along AS (PARTITION BY text_no ORDER BY place)
), windows AS (
    SELECT item_id, ahead AS phrase FROM placed
    WHERE doc_id IS NULL AND len(ahead) = least(n_words, 10)
), phrases AS (
    SELECT doc_id, place, ahead[1:width] AS phrase
    FROM placed JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
