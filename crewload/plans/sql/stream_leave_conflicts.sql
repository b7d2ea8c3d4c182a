SELECT DISTINCT l.change_id AS leave_change_id, b.change_id AS booking_change_id, acc, project,
       greatest(off_from, from_date) AS first_date, least(off_to, to_date) AS last_date
FROM employee_changes l JOIN allocation_changes b ON username = acc
WHERE l.op <> 'delete' AND off_type IS NOT NULL AND off_from <= off_to
  AND b.op <> 'delete' AND hours_per_day > 0 AND from_date <= to_date
  AND greatest(off_from, from_date) <= least(off_to, to_date)
  AND b.changed_at BETWEEN l.changed_at - INTERVAL 90 DAYS AND l.changed_at + INTERVAL 90 DAYS
