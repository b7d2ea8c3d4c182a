-- with: project_days
WITH main AS (
    SELECT acc, month, first(project ORDER BY total DESC, project) AS project
    FROM (SELECT acc, month, project, sum(hours_per_day) AS total FROM project_days GROUP BY ALL)
    GROUP BY ALL
)
SELECT a.project AS from_project, b.project AS to_project, count(*) AS moves,
       count(DISTINCT a.acc) AS people
FROM main a JOIN main b ON b.acc = a.acc AND b.month = a.month + 1 AND b.project <> a.project
GROUP BY ALL
