-- with: status_accounts, allocation_days
SELECT acc, max(date) FILTER (date < DATE '2023-03-06') AS last_booked_date,
       first(project ORDER BY date DESC, alloc_row_id) FILTER (date < DATE '2023-03-06')
           AS last_project,
       (DATE '2023-03-06' - max(date) FILTER (date < DATE '2023-03-06'))::INT AS bench_days,
       min(date) FILTER (date > DATE '2023-03-10') AS next_booked_date
FROM status_accounts LEFT JOIN (FROM allocation_days WHERE hours_per_day > 0) ON username = acc
WHERE status = 'IDLE'
GROUP BY acc
