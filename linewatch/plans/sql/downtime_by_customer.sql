SELECT customer_id, count(*) AS outages, count(*) FILTER (is_business) AS business_outages,
       count(DISTINCT service_id) AS services, sum(duration_seconds)::BIGINT AS total_seconds,
       avg(duration_seconds) AS mean_duration_seconds, max(duration_seconds) AS max_duration_seconds
FROM outages_now
WHERE customer_id IS NOT NULL
GROUP BY customer_id
