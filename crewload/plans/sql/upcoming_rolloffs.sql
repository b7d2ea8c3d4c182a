-- with: work_dates
SELECT *, (SELECT min(date) FROM work_dates w
           WHERE w.acc = f.acc AND hours > 0 AND date > first_free_date) AS next_busy_date
FROM (SELECT acc, min(date) AS first_free_date, count(*) AS free_days
      FROM work_dates
      WHERE hours <= 0 AND date BETWEEN DATE '2023-03-13' AND DATE '2023-04-07'
      GROUP BY ALL) f
WHERE acc IN (SELECT acc FROM work_dates WHERE hours > 0 AND month = 3 AND week_number = 2)
