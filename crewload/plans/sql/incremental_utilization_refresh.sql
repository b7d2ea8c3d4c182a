-- with: merge_employee_changes, merge_allocation_changes, year_weekdays
WITH booked AS (
    SELECT username AS acc, date, sum(hours_per_day) AS booked
    FROM merge_allocation_changes JOIN year_weekdays ON date BETWEEN from_date AND to_date
    GROUP BY ALL
), weeks AS (
    SELECT acc, year, month, week_number, coalesce(sum(booked), 0) AS total,
           count(*) AS working_days
    FROM merge_employee_changes e
    JOIN year_weekdays d ON date BETWEEN coalesce(unit_from, date) AND coalesce(unit_to, date)
    LEFT JOIN booked USING (acc, date)
    WHERE e.acc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM merge_employee_changes l
                      WHERE l.acc = e.acc AND l.off_type IS NOT NULL
                        AND d.date BETWEEN l.off_from AND l.off_to)
    GROUP BY ALL
)
SELECT acc, year, month, week_number, total::DOUBLE AS hours, working_days,
       total::DOUBLE / (8 * working_days) AS effort,
       CASE total WHEN 0 THEN 'IDLE' WHEN 8 * working_days THEN 'Allocated'
                  ELSE 'Not full Allocated' END AS status
FROM weeks
