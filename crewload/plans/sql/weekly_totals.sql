-- with: weekly_utilization
SELECT acc, year, month, week_number, hours, working_days FROM weekly_utilization
