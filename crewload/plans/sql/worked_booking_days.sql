-- with: allocation_business_days, employee_work_days
SELECT b.*
FROM allocation_business_days b
SEMI JOIN employee_work_days w ON w.acc = b.username AND w.date = b.date
