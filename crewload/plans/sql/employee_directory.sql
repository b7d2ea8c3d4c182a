SELECT emp_row_id, name, acc, branch, job_title FROM employees
