-- with: date_parts
SELECT date, year(date)::INT AS year, month, iso_week,
       dense_rank() OVER (PARTITION BY year(date), month ORDER BY date - weekday)::INT
           AS week_number,
       weekday
FROM date_parts
WHERE weekday < 5
