-- with: worked_booking_days, year_periods
SELECT project, year, month, week_number, count(DISTINCT username) AS people,
       coalesce(sum(hours_per_day), 0)::DOUBLE AS hours,
       coalesce(sum(hours_per_day), 0)::DOUBLE / (8 * max(weekdays)) AS fte
FROM worked_booking_days JOIN year_periods USING (year, month, week_number)
GROUP BY ALL
