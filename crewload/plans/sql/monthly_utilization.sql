-- with: exact_weeks
SELECT acc, year, month, sum(w.hours)::DOUBLE AS hours, sum(w.working_days)::BIGINT AS working_days,
       sum(w.hours)::DOUBLE / (8 * sum(w.working_days)) AS effort,
       CASE sum(w.hours) WHEN 0 THEN 'IDLE' WHEN 8 * sum(w.working_days)::BIGINT THEN 'Allocated'
                         ELSE 'Not full Allocated' END AS status,
       count(*) FILTER (w.status = 'IDLE') AS idle_periods
FROM exact_weeks w
GROUP BY ALL
