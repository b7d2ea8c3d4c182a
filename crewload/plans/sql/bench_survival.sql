-- with: idle_spells, first_rows
WITH spells AS (
    SELECT job_title, periods, next_status FROM idle_spells JOIN first_rows USING (acc)
), lengths AS (
    SELECT l.job_title, l.periods, count(*) AS at_risk,
           count(next_status) FILTER (s.periods = l.periods) AS ended
    FROM (SELECT DISTINCT job_title, periods FROM spells) l
    JOIN spells s ON s.job_title IS NOT DISTINCT FROM l.job_title AND s.periods >= l.periods
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY job_title ORDER BY periods) AS survival
FROM lengths
