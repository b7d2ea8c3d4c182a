-- with: employee_work_days
SELECT year, month, week_number, count(DISTINCT acc) AS headcount
FROM employee_work_days
GROUP BY ALL
