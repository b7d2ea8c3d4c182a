SELECT emp_row_id, name, acc, branch, job_title, unit_from, unit_to, off_type, off_from, off_to
FROM employees
