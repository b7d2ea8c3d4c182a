SELECT range::DATE AS date FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY)
