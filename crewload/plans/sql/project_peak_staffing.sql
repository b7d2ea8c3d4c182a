-- with: allocation_business_days
WITH staffed AS (
    SELECT project, date, username,
           count(DISTINCT username) OVER (PARTITION BY project, date) AS team
    FROM allocation_business_days
    WHERE project IS NOT NULL AND hours_per_day > 0
)
SELECT project, max(team) AS peak_people, first(date ORDER BY team DESC, date) AS peak_date,
       count(DISTINCT date) AS staffed_days, count(DISTINCT username) AS total_people
FROM staffed
GROUP BY ALL
