SELECT service_id, since AS downtime_start, until AS downtime_end, duration_seconds,
       customer_id, segment
FROM outages_now
WHERE is_business
