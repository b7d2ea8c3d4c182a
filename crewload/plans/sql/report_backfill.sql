-- with: exact_weeks, allocation_business_days, first_rows
SELECT year, month, week_number, acc, status,
       CASE WHEN status <> 'IDLE' THEN alloc_row_id END AS alloc_row_id,
       CASE WHEN status <> 'IDLE' THEN date END AS date,
       CASE WHEN status <> 'Not full Allocated' THEN emp_row_id END AS emp_row_id
FROM exact_weeks
JOIN first_rows USING (acc)
LEFT JOIN (SELECT username AS acc, month, week_number, alloc_row_id, date
           FROM allocation_business_days
           QUALIFY row_number() OVER (PARTITION BY username, month, week_number
                                      ORDER BY alloc_row_id, date) = 1)
    USING (acc, month, week_number)
