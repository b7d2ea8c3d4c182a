-- with: year_dates
SELECT date, year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS iso_week,
       dense_rank() OVER (PARTITION BY month(date) ORDER BY date_trunc('week', date))::INT
           AS week_number
FROM year_dates
WHERE isodow(date) <= 5
