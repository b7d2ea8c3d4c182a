-- with: not_full_headcount
SELECT * FROM not_full_headcount WHERE month = 3 AND week_number = 2
