SELECT * FROM employees
WHERE acc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY acc ORDER BY emp_row_id) = 1
