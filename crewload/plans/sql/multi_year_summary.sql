WITH weekdays AS (
    SELECT range::DATE AS date, year(range)::INT AS year, month(range)::INT AS month,
           dense_rank() OVER (PARTITION BY date_trunc('month', range)
                              ORDER BY date_trunc('week', range))::INT AS week_number
    FROM range(DATE '2022-10-01', DATE '2025-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5
    QUALIFY range >= DATE '2022-10-12'
), booked AS (
    SELECT username AS acc, date, sum(hours_per_day) AS hours
    FROM allocations JOIN weekdays ON date BETWEEN from_date AND to_date
    GROUP BY ALL
), weeks AS (
    SELECT acc, year, month, week_number,
           CASE coalesce(sum(hours), 0) WHEN 0 THEN 'IDLE' WHEN 8 * count(*) THEN 'Allocated'
                                        ELSE 'Not full Allocated' END AS status
    FROM employees e
    JOIN weekdays d ON date BETWEEN coalesce(unit_from, date) AND coalesce(unit_to, date)
    LEFT JOIN booked USING (acc, date)
    WHERE e.acc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees l
                      WHERE l.acc = e.acc AND l.off_type IS NOT NULL
                        AND d.date BETWEEN l.off_from AND l.off_to)
    GROUP BY ALL
)
SELECT year, month, week_number, coalesce(status, 'Total Employees') AS type, count(*) AS headcount
FROM weeks
GROUP BY year, month, week_number, ROLLUP (status)
