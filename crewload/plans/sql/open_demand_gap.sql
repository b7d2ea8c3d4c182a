-- with: work_dates, first_rows, year_weekdays
SELECT year, month, week_number, role, sum(demand)::DOUBLE AS demand_hours,
       sum(free)::DOUBLE AS free_hours,
       greatest(sum(demand) - sum(free), 0)::DOUBLE AS shortfall_hours
FROM (SELECT year, month, week_number, role, hours_per_day AS demand, 0 AS free
      FROM allocations JOIN year_weekdays ON date BETWEEN from_date AND to_date
      WHERE username IS NULL AND hours_per_day > 0
      UNION ALL
      SELECT year, month, week_number, job_title, 0, free
      FROM work_dates JOIN first_rows USING (acc))
GROUP BY ALL
HAVING sum(demand) > 0 OR sum(free) > 0
