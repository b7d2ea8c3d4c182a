-- with: unknown_account_matches, employee_work_days
WITH respelt AS (
    SELECT allocations.*, from_date IS NULL OR to_date IS NULL AS undated,
           CASE WHEN candidates = 1 AND NOT undated THEN suggested_acc END AS corrected_username
    FROM allocations LEFT JOIN unknown_account_matches USING (username)
    WHERE username IS NOT NULL
), judged AS (
    SELECT *,
           min(alloc_row_id) OVER (PARTITION BY coalesce(corrected_username, username), project,
                                   from_date, to_date, hours_per_day) AS first_id,
           CASE WHEN undated THEN 'quarantined' WHEN alloc_row_id > first_id THEN 'duplicate'
                WHEN corrected_username IS NOT NULL THEN 'corrected' END AS action
    FROM respelt
)
SELECT alloc_row_id, action, username, corrected_username,
       CASE WHEN action = 'duplicate' THEN first_id END AS kept_row_id,
       coalesce(sum(IF(action = 'corrected', 1, -1) * hours_per_day) FILTER (acc IS NOT NULL),
                0)::DOUBLE AS hours_change
FROM judged LEFT JOIN employee_work_days
  ON acc = IF(action = 'corrected', corrected_username, username)
 AND date BETWEEN from_date AND to_date
WHERE action IS NOT NULL
GROUP BY ALL
