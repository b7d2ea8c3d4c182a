-- with: employee_directory, status_accounts
SELECT * FROM employee_directory
WHERE acc IN (SELECT acc FROM status_accounts WHERE status = 'IDLE')
