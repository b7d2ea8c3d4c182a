-- with: exact_daily_load
SELECT DISTINCT *, least(greatest(8 - hours, 0), 8) AS free FROM exact_daily_load
