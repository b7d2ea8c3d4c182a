WITH names AS (
    SELECT spelling, translate(trim(spelling, ' ' || chr(9) || chr(160)),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
           [plain[:i - 1] || plain[i + 1:] FOR i IN range(1, length(plain) + 1)] AS shortened
    FROM (SELECT acc AS spelling FROM employees UNION SELECT username FROM allocations)
), strangers AS (
    SELECT username, count(*) AS bookings
    FROM allocations ANTI JOIN employees ON acc = username
    WHERE username IS NOT NULL
    GROUP BY ALL
), near AS (
    SELECT u.spelling AS username, a.spelling AS acc, (u.plain <> a.plain)::INT AS edits
    FROM (FROM names WHERE spelling IN (SELECT username FROM strangers)) u
    JOIN (FROM names WHERE spelling IN (SELECT acc FROM employees)) a
      ON u.plain = a.plain OR list_contains(u.shortened, a.plain)
      OR list_contains(a.shortened, u.plain)
      OR list_contains([cut[1] = cut[2] FOR cut IN list_zip(u.shortened, a.shortened)], true)
)
SELECT username, bookings, count(acc) AS candidates,
       first(acc ORDER BY edits, acc) AS suggested_acc, min(edits) AS distance
FROM strangers LEFT JOIN near USING (username)
GROUP BY ALL
