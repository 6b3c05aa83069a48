SELECT since::DATE AS start_date,
       row_number() OVER (PARTITION BY since::DATE
                          ORDER BY duration_seconds DESC, since, service_id)::INT AS day_rank,
       service_id, customer_id, since AS downtime_start, duration_seconds
FROM outages_now
WHERE is_business
QUALIFY day_rank <= 10
