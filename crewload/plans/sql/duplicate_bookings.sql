SELECT alloc_row_id, username, min(alloc_row_id) OVER alike AS kept_row_id,
       count(*) OVER alike AS copies
FROM allocations
WHERE username IS NOT NULL
WINDOW alike AS (PARTITION BY username, project, from_date, to_date, hours_per_day)
QUALIFY alloc_row_id > kept_row_id
