-- with: exact_weeks
SELECT status, acc FROM exact_weeks WHERE month = 3 AND week_number = 2
