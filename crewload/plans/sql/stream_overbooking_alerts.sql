-- with: allocation_business_days
SELECT username, date, sum(hours_per_day)::DOUBLE AS hours, count(*) AS bookings
FROM allocation_business_days
WHERE hours_per_day > 0
GROUP BY ALL
HAVING sum(hours_per_day) > 8
