-- with: not_full_detail
SELECT * FROM not_full_detail
QUALIFY row_number() OVER (PARTITION BY username ORDER BY alloc_row_id, date) = 1
