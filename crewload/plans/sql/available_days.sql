-- with: tenure_days
SELECT acc, date FROM tenure_days WHERE available
