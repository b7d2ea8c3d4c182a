-- with: numbered_weeks
WITH spells AS (
    SELECT acc, min(opens) AS start_date, max(closes) AS end_date, count(*) AS periods,
           sum(working_days)::BIGINT AS working_days, max(period_no) + 1 AS period_no
    FROM (SELECT *, period_no - row_number() OVER (PARTITION BY acc ORDER BY period_no) AS run
          FROM numbered_weeks WHERE status = 'IDLE')
    GROUP BY acc, run
)
SELECT acc, start_date, end_date, periods, s.working_days, status AS next_status
FROM spells s LEFT JOIN numbered_weeks USING (acc, period_no)
