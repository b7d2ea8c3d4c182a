WITH issues AS (
    SELECT 'employees' AS source, emp_row_id AS row_id, unnest([
        CASE WHEN acc IS NULL THEN 'no_account' END,
        CASE WHEN unit_from > unit_to THEN 'inverted_tenure' END,
        CASE WHEN off_type IS NULL THEN
                 CASE WHEN off_from IS NOT NULL OR off_to IS NOT NULL THEN 'leave_type_missing' END
             WHEN off_from IS NULL OR off_to IS NULL THEN 'leave_date_missing'
             WHEN off_from > off_to THEN 'inverted_leave' END]) AS issue
    FROM employees
    UNION ALL
    SELECT 'allocations', alloc_row_id, 'unassigned' FROM allocations WHERE username IS NULL
    UNION ALL
    SELECT 'allocations', alloc_row_id, unnest([
        CASE WHEN from_date IS NULL OR to_date IS NULL THEN 'booking_date_missing'
             WHEN from_date > to_date THEN 'inverted_booking' END,
        CASE WHEN hours_per_day IS NULL THEN 'hours_missing'
             WHEN hours_per_day < 0 OR hours_per_day > 24 THEN 'hours_out_of_range' END,
        CASE WHEN username NOT IN (SELECT acc FROM employees WHERE acc IS NOT NULL)
             THEN 'unknown_account' END])
    FROM allocations
    WHERE username IS NOT NULL
)
SELECT *, issue LIKE '%date_missing' AS fatal FROM issues WHERE issue IS NOT NULL
