-- with: first_rows, year_dates
WITH presence AS (
    SELECT acc, date,
           bool_or(coalesce(unit_from <= date, true) AND coalesce(date <= unit_to, true)) AS today,
           bool_or(coalesce(unit_from < date, true) AND coalesce(date - 1 <= unit_to, true))
               AS yesterday
    FROM employees, year_dates
    GROUP BY ALL
)
SELECT branch, year(date)::INT AS year, month(date)::INT AS month,
       count(*) FILTER (yesterday AND day(date) = 1) AS opening,
       count(*) FILTER (today AND NOT yesterday) AS joins,
       count(*) FILTER (yesterday AND NOT today) AS exits,
       count(*) FILTER (today AND date = last_day(date)) AS closing
FROM presence JOIN first_rows USING (acc)
GROUP BY ALL
