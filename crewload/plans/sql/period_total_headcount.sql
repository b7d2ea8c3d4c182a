-- with: total_headcount
SELECT * FROM total_headcount WHERE month = 3 AND week_number = 2
