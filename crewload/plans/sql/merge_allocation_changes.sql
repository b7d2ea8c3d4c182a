SELECT *, NULL::BIGINT AS last_change_id
FROM allocations ANTI JOIN allocation_changes USING (alloc_row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at), change_id AS last_change_id
FROM allocation_changes
QUALIFY row_number() OVER (PARTITION BY alloc_row_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
