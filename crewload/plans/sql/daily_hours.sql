-- with: allocation_days
SELECT username, date, coalesce(sum(hours_per_day), 0)::DOUBLE AS hours
FROM allocation_days
GROUP BY ALL
