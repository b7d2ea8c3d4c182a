-- with: exact_weeks, total_headcount
SELECT year, month, week_number, 'Total Employees' AS type, headcount FROM total_headcount
UNION ALL
SELECT year, month, week_number, status, count(*) FROM exact_weeks GROUP BY ALL
