SELECT service_id, since AS downtime_start, until AS downtime_end, duration_seconds,
       assigned_at, customer_id, segment
FROM outages_now
WHERE assigned_at IS NOT NULL
