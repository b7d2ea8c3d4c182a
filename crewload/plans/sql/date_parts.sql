-- with: date_spine
SELECT date, (isodow(date) - 1)::INT AS weekday, month(date)::INT AS month,
       weekofyear(date)::INT AS iso_week
FROM date_spine
