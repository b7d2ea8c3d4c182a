-- with: worked_booking_days
SELECT username AS acc, project, date, year, month, week_number, hours_per_day
FROM worked_booking_days
WHERE project IS NOT NULL AND hours_per_day > 0
