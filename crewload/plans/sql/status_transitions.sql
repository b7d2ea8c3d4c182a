-- with: numbered_weeks, year_periods
SELECT year, month, week_number, coalesce(was, 'Absent') AS from_status,
       coalesce(status, 'Absent') AS to_status, count(*) AS accounts
FROM (SELECT acc, period_no + 1 AS period_no, status AS was FROM numbered_weeks)
FULL JOIN (SELECT acc, period_no, status FROM numbered_weeks) USING (acc, period_no)
JOIN year_periods USING (period_no)
WHERE period_no > 1
GROUP BY ALL
