-- with: work_dates
WITH joiners AS (
    SELECT acc, month(min(unit_from))::INT AS join_month
    FROM employees
    WHERE acc IS NOT NULL
    GROUP BY acc
    HAVING bool_and(unit_from IS NOT NULL) AND year(min(unit_from)) = 2023
), waits AS (
    SELECT acc, min(earlier) FILTER (hours > 0) AS wait
    FROM (SELECT *, row_number() OVER (PARTITION BY acc ORDER BY date) - 1 AS earlier
          FROM work_dates)
    GROUP BY acc
)
SELECT join_month, count(*) AS joiners, count(wait) AS placed, avg(wait) AS mean_wait_days,
       max(wait) AS max_wait_days
FROM joiners LEFT JOIN waits USING (acc)
GROUP BY ALL
