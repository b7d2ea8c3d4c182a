-- with: project_days
WITH teams AS (
    SELECT *, count(*) OVER (PARTITION BY project) AS people
    FROM (SELECT DISTINCT project, acc FROM project_days)
    QUALIFY people >= 3
)
SELECT a.project AS project_a, b.project AS project_b, count(*) AS shared_people,
       count(*) / (max(a.people + b.people) - count(*)) AS similarity
FROM teams a JOIN teams b ON b.acc = a.acc AND a.project < b.project
GROUP BY a.project, b.project
HAVING similarity >= 0.5
