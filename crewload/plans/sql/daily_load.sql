-- with: exact_daily_load
SELECT * REPLACE (hours::DOUBLE AS hours) FROM exact_daily_load
