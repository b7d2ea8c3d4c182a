SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE
           AS date
FROM (SELECT 2023 AS year
      UNION SELECT year(unit_from) FROM employees
      UNION SELECT year(from_date) FROM allocations)
