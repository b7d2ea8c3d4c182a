-- with: valid_bookings
SELECT * RENAME (name AS alloc_name),
       unnest(generate_series(from_date, to_date, INTERVAL 1 DAY))::DATE AS date
FROM valid_bookings
