-- with: work_dates, first_rows
SELECT acc, name, branch, job_title, min(free)::DOUBLE AS min_free_hours,
       sum(free)::DOUBLE AS free_hours
FROM work_dates JOIN first_rows USING (acc)
WHERE date BETWEEN DATE '2023-04-03' AND DATE '2023-04-14'
GROUP BY ALL
HAVING count(*) = 10 AND min(free) >= 4
