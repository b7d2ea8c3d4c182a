-- with: weekly_utilization, incremental_utilization_refresh
SELECT acc, year, month, week_number, o.hours AS old_hours, n.hours AS new_hours,
       o.working_days AS old_working_days, n.working_days AS new_working_days,
       o.status AS old_status, n.status AS new_status
FROM weekly_utilization o
FULL JOIN incremental_utilization_refresh n USING (acc, year, month, week_number)
WHERE o.hours IS DISTINCT FROM n.hours OR o.working_days IS DISTINCT FROM n.working_days
