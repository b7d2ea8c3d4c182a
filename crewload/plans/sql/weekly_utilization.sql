-- with: exact_weeks
SELECT * REPLACE (hours::DOUBLE AS hours) FROM exact_weeks
