SELECT changed_at::DATE AS date, op, count(*) AS changes,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
       count(*) FILTER (from_date < changed_at::DATE) AS backdated_changes,
       floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM allocation_changes)
GROUP BY ALL
