-- with: incremental_utilization_refresh
SELECT year, month, week_number, coalesce(status, 'Total Employees') AS type, count(*) AS headcount
FROM incremental_utilization_refresh
GROUP BY year, month, week_number, ROLLUP (status)
