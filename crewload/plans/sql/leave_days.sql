SELECT emp_row_id, acc, off_type,
       unnest(generate_series(off_from, off_to, INTERVAL 1 DAY))::DATE AS date
FROM employees
WHERE acc IS NOT NULL AND off_type IS NOT NULL AND off_from <= off_to
