-- with: quality_counts
WITH judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines AS any_failed,
           translate(IF(contains(source, '://'), regexp_extract(source, '://([^/?#]*)', 1), source),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS authority,
           nullif(regexp_replace(authority, '^www\.|:\d+$', '', 'g'), '') AS host
    FROM quality_counts
), hosts AS (
    SELECT host, count(*) AS pages, count(*) FILTER (any_failed) AS failures
    FROM judged WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(failures / pages) OVER () AS mean, var_pop(failures / pages) OVER () AS spread,
           avg(1 / pages) OVER () AS noise
    FROM hosts
), shrunk AS (
    SELECT host, spread - mean * (1 - mean) * noise AS excess,
           mean * (1 - mean) * (1 - noise) / excess - 1 AS fitted,
           IF(excess > 0 AND noise < 1, least(greatest(fitted, 2), 1000), 1000) AS weight,
           round((failures + mean * weight) / (pages + weight), 9) AS host_failure_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words
           AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host_failure_rate
FROM judged LEFT JOIN shrunk USING (host)
