-- with: exact_weeks, year_periods
SELECT * FROM exact_weeks JOIN year_periods USING (year, month, week_number)
