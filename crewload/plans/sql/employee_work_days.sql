-- with: available_days, year_weekdays
SELECT acc, date, year, month, iso_week, week_number
FROM available_days JOIN year_weekdays USING (date)
