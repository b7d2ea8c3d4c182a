-- with: allocation_business_days
SELECT alloc_row_id, username, project, min(date) AS first_date, max(date) AS last_date,
       count(*) AS leave_days, sum(hours_per_day)::DOUBLE AS uncovered_hours
FROM allocation_business_days
WHERE hours_per_day > 0
  AND EXISTS (SELECT 1 FROM employees
              WHERE acc = username AND off_type IS NOT NULL AND date BETWEEN off_from AND off_to)
GROUP BY ALL
