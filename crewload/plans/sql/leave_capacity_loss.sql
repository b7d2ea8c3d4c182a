-- with: tenure_days, leave_days, year_weekdays, first_rows
SELECT year, month, branch, lost.off_type, count(DISTINCT acc) AS people, count(*) AS lost_days
FROM (SELECT acc, date, arg_min(off_type, emp_row_id) AS off_type
      FROM leave_days SEMI JOIN tenure_days USING (acc, date)
      GROUP BY ALL) lost
JOIN year_weekdays USING (date)
JOIN first_rows USING (acc)
GROUP BY ALL
