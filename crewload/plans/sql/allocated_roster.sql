-- with: allocated_detail
SELECT * FROM allocated_detail
QUALIFY row_number() OVER (PARTITION BY username ORDER BY alloc_row_id, date, emp_row_id) = 1
