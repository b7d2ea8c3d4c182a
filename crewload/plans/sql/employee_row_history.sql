WITH states AS (
    SELECT emp_row_id, change_id, changed_at,
           CASE WHEN op IS DISTINCT FROM 'delete' THEN struct_pack(
               name, acc, branch, job_title, unit_from, unit_to, off_type, off_from, off_to
           ) END AS state
    FROM (FROM employee_changes UNION ALL BY NAME FROM employees)
    QUALIFY row_number() OVER (PARTITION BY emp_row_id, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY emp_row_id ORDER BY changed_at NULLS FIRST)
), closed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY emp_row_id ORDER BY changed_at NULLS FIRST)
                  AS valid_to
    FROM effective
)
SELECT emp_row_id,
       row_number() OVER (PARTITION BY emp_row_id ORDER BY changed_at NULLS FIRST)::INT AS version,
       change_id, changed_at AS valid_from, valid_to, state.*
FROM closed
WHERE state IS NOT NULL
