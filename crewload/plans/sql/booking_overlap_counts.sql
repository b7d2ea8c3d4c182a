-- with: valid_bookings
SELECT a.alloc_row_id, a.username, count(*) - 1 AS overlap_count,
       count(*) FILTER (a.project IS NOT DISTINCT FROM b.project) - 1 AS same_project_count
FROM valid_bookings a
JOIN valid_bookings b
    ON b.username = a.username AND b.from_date <= a.to_date AND a.from_date <= b.to_date
GROUP BY ALL
