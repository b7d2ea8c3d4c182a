-- with: valid_bookings, year_dates, tenure_days
SELECT year(d.date)::INT AS year, month(d.date)::INT AS month,
       CASE WHEN known IS NULL THEN 'unknown_account'
            WHEN isodow(d.date) > 5 THEN 'weekend'
            WHEN available IS NULL THEN 'outside_tenure'
            WHEN NOT available THEN 'on_leave'
            ELSE 'counted' END AS bucket,
       count(*) AS booking_days, count(DISTINCT username) AS usernames,
       coalesce(sum(hours_per_day), 0)::DOUBLE AS hours
FROM valid_bookings
JOIN year_dates d ON d.date BETWEEN from_date AND to_date
LEFT JOIN (SELECT DISTINCT acc AS known FROM employees) ON known = username
LEFT JOIN (SELECT DISTINCT acc, date, available FROM tenure_days) t
    ON t.acc = username AND t.date = d.date
GROUP BY ALL
