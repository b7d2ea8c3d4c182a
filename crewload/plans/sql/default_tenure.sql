SELECT emp_row_id, acc, coalesce(unit_from, DATE '2023-01-01') AS unit_from,
       coalesce(unit_to, DATE '2023-12-31') AS unit_to
FROM employees
