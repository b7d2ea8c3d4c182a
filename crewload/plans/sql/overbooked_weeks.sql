-- with: exact_weeks, work_dates
SELECT acc, year, month, week_number, w.hours::DOUBLE AS hours, working_days, effort,
       (w.hours - 8 * working_days)::DOUBLE AS excess_hours,
       count(*) FILTER (d.hours > 8) AS days_over, max(d.hours)::DOUBLE AS peak_day_hours
FROM exact_weeks w JOIN work_dates d USING (acc, year, month, week_number)
WHERE w.hours > 8 * working_days
GROUP BY ALL
