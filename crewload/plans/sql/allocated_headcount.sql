-- with: exact_weeks
SELECT year, month, week_number, count(DISTINCT acc) AS headcount
FROM exact_weeks
WHERE status = 'Allocated'
GROUP BY ALL
