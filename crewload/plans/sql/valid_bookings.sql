SELECT * FROM allocations WHERE username IS NOT NULL AND from_date <= to_date
