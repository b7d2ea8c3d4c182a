WITH bytes AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte,
           IF(place + 199 <= octet_length(data), md5(data[place:place + 199]), NULL) AS ahead
    FROM (
        SELECT doc_id, encode(text) AS data, unnest(range(1, strlen(text) + 1)) AS place
        FROM documents
    )
), starts AS (
    SELECT *, count(ahead) OVER (PARTITION BY ahead) > 1 AS repeated FROM bytes
), covered AS (
    SELECT *, bool_or(repeated) OVER (along ROWS 199 PRECEDING) AS removed,
           bool_or(repeated) OVER (along ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows
    FROM starts WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
