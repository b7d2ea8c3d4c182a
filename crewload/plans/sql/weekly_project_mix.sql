-- with: exact_weeks, project_days
SELECT acc, year, month, week_number, status, coalesce(ranked, []) AS projects,
       ranked[1] AS main_project, most::DOUBLE AS main_hours
FROM exact_weeks
LEFT JOIN (SELECT acc, month, week_number, list(project ORDER BY total DESC, project) AS ranked,
                  max(total) AS most
           FROM (SELECT acc, month, week_number, project, sum(hours_per_day) AS total
                 FROM project_days GROUP BY ALL)
           GROUP BY ALL) USING (acc, month, week_number)
