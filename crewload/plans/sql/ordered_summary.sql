-- with: headcount_summary
SELECT * FROM headcount_summary
ORDER BY year, month, week_number,
         list_position(['Total Employees', 'Allocated', 'Not full Allocated', 'IDLE'], type)
