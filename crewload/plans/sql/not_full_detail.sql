-- with: allocation_business_days, status_accounts
SELECT *
FROM allocation_business_days
WHERE month = 3 AND week_number = 2
  AND username IN (SELECT acc FROM status_accounts WHERE status = 'Not full Allocated')
