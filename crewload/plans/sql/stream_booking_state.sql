WITH winners AS (
    SELECT *, count(DISTINCT change_id) OVER (PARTITION BY alloc_row_id) AS changes
    FROM allocation_changes
    QUALIFY row_number() OVER (PARTITION BY alloc_row_id
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT alloc_row_id, change_id AS last_change_id, changed_at, false AS deleted, username, project,
       from_date, to_date, hours_per_day, changes
FROM winners
WHERE op <> 'delete'
UNION ALL BY NAME
SELECT alloc_row_id, change_id AS last_change_id, changed_at, true AS deleted, changes
FROM winners
WHERE op = 'delete'
