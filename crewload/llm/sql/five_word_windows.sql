-- Every word of every document, with the phrase of up to five words that starts there.
SELECT *, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                    lead(word, 3) OVER along, lead(word, 4) OVER along) AS phrase
FROM (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
)
WINDOW along AS (PARTITION BY doc_id ORDER BY place)
