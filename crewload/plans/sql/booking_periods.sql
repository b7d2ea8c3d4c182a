-- with: allocation_business_days
SELECT alloc_row_id, username, project, year, month, week_number, min(date) AS first_date,
       max(date) AS last_date, count(*) AS business_days,
       coalesce(sum(hours_per_day), 0)::DOUBLE AS planned_hours
FROM allocation_business_days
GROUP BY ALL
