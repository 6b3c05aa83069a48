SELECT service_id, since AS downtime_start, until AS downtime_end, duration_seconds
FROM outages_now
