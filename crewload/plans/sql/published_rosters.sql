-- with: report_backfill
SELECT * FROM report_backfill WHERE month = 3 AND week_number = 2
