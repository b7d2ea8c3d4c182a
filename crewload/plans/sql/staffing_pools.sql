-- with: project_days
WITH RECURSIVE links AS (
    SELECT DISTINCT acc, project FROM project_days
), neighbours AS (
    SELECT DISTINCT a.project, b.project AS other FROM links a JOIN links b USING (acc)
), reached(project, acc) AS (
    SELECT project, min(acc) FROM links GROUP BY project
    UNION
    SELECT other, acc FROM reached JOIN neighbours USING (project)
), pooled AS (
    SELECT * FROM links
    JOIN (SELECT project, min(acc) AS pool_id FROM reached GROUP BY project) USING (project)
)
SELECT DISTINCT acc, pool_id, count(DISTINCT acc) OVER (PARTITION BY pool_id) AS pool_people,
       count(DISTINCT project) OVER (PARTITION BY pool_id) AS pool_projects
FROM pooled
