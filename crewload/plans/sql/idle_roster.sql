-- with: idle_detail
SELECT * FROM idle_detail
QUALIFY row_number() OVER (PARTITION BY acc ORDER BY emp_row_id) = 1
