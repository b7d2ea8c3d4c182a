-- with: project_days, first_rows
SELECT * EXCLUDE (total), total::DOUBLE AS hours,
       (total * 10000)::DOUBLE / (sum(total * 10000) OVER (PARTITION BY project, month))::DOUBLE
           AS share
FROM (SELECT project, year, month, branch, count(DISTINCT acc) AS people,
             sum(hours_per_day) AS total
      FROM project_days JOIN first_rows USING (acc)
      GROUP BY ALL)
