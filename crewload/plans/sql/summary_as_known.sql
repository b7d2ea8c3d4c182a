-- with: year_periods, year_weekdays
WITH known_employees AS (
    SELECT *
    FROM (FROM employee_changes UNION ALL BY NAME FROM employees)
    JOIN year_periods ON received_at IS NULL OR received_at < opens
    QUALIFY row_number() OVER (PARTITION BY period_no, emp_row_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
), known_bookings AS (
    SELECT username, from_date, to_date, hours_per_day, opens, closes
    FROM (FROM allocation_changes UNION ALL BY NAME FROM allocations)
    JOIN year_periods ON received_at IS NULL OR received_at < opens
    QUALIFY row_number() OVER (PARTITION BY period_no, alloc_row_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
), booked AS (
    SELECT username AS acc, date, sum(hours_per_day) AS hours
    FROM known_bookings
    JOIN year_weekdays ON date BETWEEN opens AND closes AND date BETWEEN from_date AND to_date
    GROUP BY ALL
), weeks AS (
    SELECT acc, year, month, week_number,
           CASE coalesce(sum(hours), 0) WHEN 0 THEN 'IDLE' WHEN 8 * count(*) THEN 'Allocated'
                                        ELSE 'Not full Allocated' END AS status
    FROM known_employees e
    JOIN year_weekdays d USING (year, month, week_number)
    LEFT JOIN booked USING (acc, date)
    WHERE e.acc IS NOT NULL AND date BETWEEN coalesce(unit_from, date) AND coalesce(unit_to, date)
      AND NOT EXISTS (SELECT 1 FROM known_employees l
                      WHERE l.acc = e.acc AND l.period_no = e.period_no AND l.off_type IS NOT NULL
                        AND d.date BETWEEN l.off_from AND l.off_to)
    GROUP BY ALL
)
SELECT year, month, week_number, coalesce(status, 'Total Employees') AS type, count(*) AS headcount
FROM weeks
GROUP BY year, month, week_number, ROLLUP (status)
