-- with: year_weekdays
SELECT year, month, week_number, min(date) AS opens, max(date) AS closes, count(*) AS weekdays,
       row_number() OVER (ORDER BY min(date)) AS period_no
FROM year_weekdays
GROUP BY year, month, week_number
