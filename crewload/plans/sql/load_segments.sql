-- with: daily_hours
SELECT username, min(date) AS start_date, max(date) AS end_date, hours
FROM (SELECT *, date - row_number() OVER (PARTITION BY username, hours ORDER BY date)::INT AS run
      FROM daily_hours)
GROUP BY username, hours, run
