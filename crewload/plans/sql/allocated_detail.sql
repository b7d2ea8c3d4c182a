-- with: allocation_business_days, employee_directory, status_accounts
SELECT *
FROM allocation_business_days JOIN employee_directory ON acc = username
WHERE month = 3 AND week_number = 2
  AND username IN (SELECT acc FROM status_accounts WHERE status = 'Allocated')
