-- with: work_dates, first_rows
SELECT branch, quarter,
       row_number() OVER (PARTITION BY branch, quarter ORDER BY total DESC, acc)::INT AS position,
       acc, name, total::DOUBLE AS free_hours
FROM (SELECT acc, quarter(date)::INT AS quarter, sum(free) AS total FROM work_dates GROUP BY ALL)
JOIN first_rows USING (acc)
WHERE total > 0
QUALIFY position <= 10
