-- with: headcount_summary, stream_live_summary
SELECT * FROM headcount_summary WHERE NOT (month = 3 AND week_number = 2)
UNION ALL
SELECT * FROM stream_live_summary WHERE month = 3 AND week_number = 2
