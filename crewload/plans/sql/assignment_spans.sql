-- with: valid_bookings
WITH reached AS (
    SELECT *, max(to_date) OVER (PARTITION BY username, project ORDER BY from_date, alloc_row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM valid_bookings
), gaps AS (
    SELECT *, list_contains(
        [reach + i < from_date AND isodow(reach + i) <= 5 FOR i IN [1, 2, 3]], true) AS after_gap
    FROM reached
), numbered AS (
    SELECT *, count(*) FILTER (after_gap)
                  OVER (PARTITION BY username, project ORDER BY from_date, alloc_row_id) AS span
    FROM gaps
)
SELECT username, project, min(from_date) AS start_date, max(to_date) AS end_date,
       count(*) AS bookings
FROM numbered
GROUP BY username, project, span
