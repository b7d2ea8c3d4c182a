WITH RECURSIVE kept AS (
    SELECT vec_id, label, embedding, len(embedding) // 16 AS width,
           row_number() OVER (ORDER BY vec_id) - 1 AS number
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, number, place // width AS part, place % width AS position,
           floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(embedding) AS x, unnest(range(len(embedding))) AS place FROM kept)
), codebooks AS (
    SELECT 0 AS step, part, number AS entry, position, value AS centre
    FROM components WHERE number < 64
    UNION ALL
    SELECT step + 1, part, entry, position,
           coalesce(floor(avg(value) FILTER (nearness = 1))::BIGINT, centre)
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) AS nearness
        FROM (
            SELECT *, sum((value - centre) * (value - centre))
                          OVER (PARTITION BY vec_id, part, entry) AS distance
            FROM components JOIN codebooks USING (part, position) WHERE step < 2
        )
    )
    GROUP BY step, part, entry, position, centre
), nearest AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks USING (part, position) WHERE step = 2
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (
           SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, position))
           FROM codebooks WHERE step = 2
       ) AS codebooks_sha256
FROM nearest JOIN kept USING (vec_id) GROUP BY vec_id, label
