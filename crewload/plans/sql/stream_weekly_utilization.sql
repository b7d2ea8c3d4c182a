-- with: weekly_utilization
SELECT * FROM weekly_utilization
