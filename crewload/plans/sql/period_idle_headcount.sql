-- with: idle_headcount
SELECT * FROM idle_headcount WHERE month = 3 AND week_number = 2
