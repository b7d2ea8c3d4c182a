-- with: load_member_exports, load_allocation_exports, year_weekdays
WITH dates AS (
    SELECT date FROM year_weekdays WHERE month = 3 AND week_number = 2
), booked AS (
    SELECT username AS acc, *
    FROM load_allocation_exports JOIN dates ON date BETWEEN from_date AND to_date
), statuses AS (
    SELECT acc, CASE coalesce(sum(hours), 0) WHEN 0 THEN 'IDLE' WHEN 8 * count(*) THEN 'Allocated'
                                             ELSE 'Not full Allocated' END AS status
    FROM load_member_exports e
    JOIN dates d ON date BETWEEN coalesce(unit_from, date) AND coalesce(unit_to, date)
    LEFT JOIN (SELECT acc, date, sum(hours_per_day) AS hours FROM booked GROUP BY ALL)
        USING (acc, date)
    WHERE e.acc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM load_member_exports l
                      WHERE l.acc = e.acc AND l.off_type IS NOT NULL
                        AND d.date BETWEEN l.off_from AND l.off_to)
    GROUP BY ALL
)
SELECT 'Summary' AS sheet, coalesce(status, 'Total Employees') AS label, count(*) AS headcount
FROM statuses
GROUP BY ROLLUP (status)
HAVING count(*) > 0
UNION ALL BY NAME
SELECT status AS sheet, acc AS label,
       (SELECT first(project ORDER BY file_path, line_no) FROM booked b
        WHERE b.acc = s.acc AND status <> 'IDLE') AS project,
       (SELECT first(name ORDER BY file_path, line_no) FROM load_member_exports m
        WHERE m.acc = s.acc AND status <> 'Not full Allocated') AS name
FROM statuses s
