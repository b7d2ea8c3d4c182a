-- with: employee_work_days, allocation_business_days
SELECT w.*, coalesce(booked, 0) AS hours
FROM employee_work_days w
LEFT JOIN (SELECT username AS acc, date, sum(hours_per_day) AS booked
           FROM allocation_business_days GROUP BY ALL) USING (acc, date)
