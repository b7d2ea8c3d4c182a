-- with: headcount_summary
SELECT * FROM headcount_summary WHERE month = 3 AND week_number = 2
