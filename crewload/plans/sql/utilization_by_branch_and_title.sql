-- with: exact_weeks, first_rows
SELECT year, month,
       ['branch_title', 'branch', 'title', 'all'][grouping(branch, job_title) + 1] AS level,
       branch, job_title, count(DISTINCT acc) AS headcount, sum(w.hours)::DOUBLE AS hours,
       8 * sum(working_days)::BIGINT AS capacity_hours,
       sum(w.hours)::DOUBLE / (8 * sum(working_days)) AS effort,
       avg((status = 'IDLE')::INT) AS idle_share
FROM exact_weeks w JOIN first_rows USING (acc)
GROUP BY year, month, CUBE (branch, job_title)
