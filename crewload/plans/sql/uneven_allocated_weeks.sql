-- with: exact_weeks, work_dates
SELECT acc, year, month, week_number, count(*) FILTER (d.hours > 8) AS days_over,
       count(*) FILTER (d.hours < 8) AS days_under, min(d.hours)::DOUBLE AS min_day_hours,
       max(d.hours)::DOUBLE AS max_day_hours
FROM exact_weeks JOIN work_dates d USING (acc, year, month, week_number)
WHERE status = 'Allocated'
GROUP BY ALL
HAVING bool_or(d.hours <> 8)
