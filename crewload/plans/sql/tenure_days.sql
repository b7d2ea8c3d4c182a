-- with: default_tenure, year_dates
SELECT emp_row_id, acc, date,
       NOT EXISTS (SELECT 1 FROM employees l
                   WHERE l.acc = t.acc AND l.off_type IS NOT NULL
                     AND d.date BETWEEN l.off_from AND l.off_to) AS available
FROM default_tenure t
JOIN year_dates d ON date BETWEEN unit_from AND unit_to
WHERE acc IS NOT NULL
