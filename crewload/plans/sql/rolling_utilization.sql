-- with: numbered_weeks
SELECT w.acc, w.year, w.month, w.week_number, w.effort,
       max(p.effort) FILTER (p.period_no = w.period_no - 1) AS previous_effort,
       count(*) AS periods_present,
       sum(p.hours)::DOUBLE / (8 * sum(p.working_days)) AS rolling_effort
FROM numbered_weeks w
JOIN numbered_weeks p ON p.acc = w.acc AND p.period_no BETWEEN w.period_no - 3 AND w.period_no
GROUP BY ALL
