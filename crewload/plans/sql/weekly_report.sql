-- with: published_summary, published_rosters
SELECT 'Summary' AS sheet, type AS label, headcount FROM published_summary
UNION ALL BY NAME
SELECT status AS sheet, acc AS label, alloc_row_id, date, emp_row_id FROM published_rosters
