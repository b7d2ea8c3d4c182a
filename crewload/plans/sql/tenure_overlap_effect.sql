-- with: weekly_utilization, work_dates
SELECT acc, year, month, week_number, w.hours, working_days, status,
       sum(d.hours)::DOUBLE AS distinct_hours, count(*) AS distinct_days,
       CASE sum(d.hours) WHEN 0 THEN 'IDLE' WHEN 8 * count(*) THEN 'Allocated'
                         ELSE 'Not full Allocated' END AS distinct_status
FROM weekly_utilization w JOIN work_dates d USING (acc, year, month, week_number)
GROUP BY acc, year, month, week_number, w.hours, working_days, status
HAVING count(*) < working_days
