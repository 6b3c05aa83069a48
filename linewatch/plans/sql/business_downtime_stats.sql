SELECT avg(duration_seconds) AS mean_duration_seconds, max(duration_seconds) AS max_duration_seconds
FROM outages_now
WHERE is_business
