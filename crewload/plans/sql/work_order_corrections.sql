-- with: employee_work_days
WITH stated AS (
    SELECT alloc_row_id, max(work_order_id) AS work_order_id,
           last(from_date ORDER BY work_order_id) FILTER (from_date IS NOT NULL) AS stated_from,
           last(to_date ORDER BY work_order_id) FILTER (to_date IS NOT NULL) AS stated_to,
           last(hours_per_day ORDER BY work_order_id)
               FILTER (hours_per_day IS NOT NULL) AS stated_hours
    FROM work_orders GROUP BY alloc_row_id
), intended AS (
    SELECT *,
           from_date > to_date AND coalesce(stated_from, stated_to) IS NOT NULL
               AND coalesce(stated_from, to_date) = to_date
               AND coalesce(stated_to, from_date) = from_date AS swapped,
           IF(swapped, to_date, coalesce(stated_from, from_date)) AS right_from,
           IF(swapped, from_date, coalesce(stated_to, to_date)) AS right_to,
           coalesce(stated_hours, hours_per_day) AS right_hours
    FROM allocations JOIN stated USING (alloc_row_id)
), judged AS (
    SELECT *,
           from_date IS DISTINCT FROM right_from AS bad_start,
           to_date IS DISTINCT FROM right_to AS bad_end,
           CASE WHEN swapped THEN 'swapped'
                WHEN bad_start AND from_date IS NULL OR bad_end AND to_date IS NULL
                    THEN 'left_blank'
                WHEN bad_start AND bad_end THEN 'other'
                WHEN bad_start THEN 'wrong_start'
                WHEN bad_end THEN 'wrong_end' END AS date_error,
           CASE WHEN hours_per_day IS NOT DISTINCT FROM right_hours THEN NULL
                WHEN hours_per_day IS NULL THEN 'left_blank'
                WHEN hours_per_day = 0 THEN 'zero'
                WHEN hours_per_day = -right_hours THEN 'sign'
                WHEN hours_per_day = 5 * right_hours THEN 'weekly_total'
                WHEN hours_per_day = 10 * right_hours OR 10 * hours_per_day = right_hours
                    THEN 'decimal_point'
                ELSE 'other' END AS hours_error
    FROM intended
)
SELECT alloc_row_id, work_order_id, username, date_error, hours_error,
       right_from AS from_date, right_to AS to_date, right_hours::DOUBLE AS hours_per_day,
       (coalesce(sum(right_hours) FILTER (date BETWEEN right_from AND right_to), 0)
        - coalesce(sum(judged.hours_per_day)
                       FILTER (date BETWEEN judged.from_date AND judged.to_date), 0)
       )::DOUBLE AS hours_change
FROM judged LEFT JOIN employee_work_days ON acc = username
WHERE date_error IS NOT NULL OR hours_error IS NOT NULL
GROUP BY ALL
