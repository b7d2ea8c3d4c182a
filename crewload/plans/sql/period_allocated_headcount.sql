-- with: allocated_headcount
SELECT * FROM allocated_headcount WHERE month = 3 AND week_number = 2
