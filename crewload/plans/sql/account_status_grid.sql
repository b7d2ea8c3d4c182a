-- with: exact_weeks, first_rows, year_periods
SELECT acc, name, branch, string_agg(coalesce(status[1], '-'), '' ORDER BY period_no) AS statuses,
       count(*) FILTER (status = 'Allocated') AS allocated_periods,
       count(*) FILTER (status = 'Not full Allocated') AS not_full_periods,
       count(*) FILTER (status = 'IDLE') AS idle_periods
FROM (FROM first_rows, year_periods) LEFT JOIN exact_weeks USING (acc, month, week_number)
GROUP BY ALL
HAVING count(status) > 0
