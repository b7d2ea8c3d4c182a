-- with: exact_daily_load
SELECT acc, year, month, week_number, sum(d.hours) AS hours, count(*) AS working_days,
       sum(d.hours)::DOUBLE / (8 * count(*)) AS effort,
       CASE sum(d.hours) WHEN 0 THEN 'IDLE' WHEN 8 * count(*) THEN 'Allocated'
                         ELSE 'Not full Allocated' END AS status
FROM exact_daily_load d
GROUP BY ALL
