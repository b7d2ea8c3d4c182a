-- with: exact_weeks
WITH typed AS (
    SELECT request_id,
           try_cast(regexp_extract(month_text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS DOUBLE) AS m,
           try_cast(regexp_extract(week_text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS DOUBLE) AS w
    FROM report_requests
), checked AS (
    SELECT *, CASE WHEN m IS NULL THEN 'month_not_integer'
                   WHEN m NOT BETWEEN 1 AND 12 THEN 'month_out_of_range'
                   WHEN w IS NULL THEN 'week_not_integer'
                   WHEN w NOT BETWEEN 1 AND 6 THEN 'week_out_of_range'
                   ELSE 'ok' END AS outcome
    FROM typed
)
SELECT request_id, outcome, m::INT AS month, w::INT AS week_number, count(acc) AS total,
       count(*) FILTER (status = 'Allocated') AS allocated,
       count(*) FILTER (status = 'Not full Allocated') AS not_full,
       count(*) FILTER (status = 'IDLE') AS idle
FROM checked LEFT JOIN exact_weeks x ON x.month = m AND x.week_number = w
WHERE outcome = 'ok'
GROUP BY ALL
UNION ALL BY NAME
SELECT request_id, outcome FROM checked WHERE outcome <> 'ok'
