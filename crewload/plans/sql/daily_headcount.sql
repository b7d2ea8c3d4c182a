-- with: tenure_days, year_dates
WITH people AS (
    SELECT DISTINCT acc, date, available FROM tenure_days
), engaged AS (
    SELECT DISTINCT username AS acc, date, true AS has_hours
    FROM allocations JOIN year_dates ON date BETWEEN from_date AND to_date
    WHERE hours_per_day > 0
)
SELECT date, (isodow(date) - 1)::INT AS weekday, count(acc) AS present,
       count(*) FILTER (NOT available) AS on_leave,
       count(*) FILTER (available AND has_hours) AS booked
FROM year_dates LEFT JOIN people USING (date) LEFT JOIN engaged USING (acc, date)
GROUP BY ALL
