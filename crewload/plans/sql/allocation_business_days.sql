-- with: valid_bookings, year_weekdays
SELECT * RENAME (name AS alloc_name)
FROM valid_bookings JOIN year_weekdays ON date BETWEEN from_date AND to_date
