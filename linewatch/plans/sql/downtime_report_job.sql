SELECT (SELECT count(*) FROM monitoring_events) AS monitoring_rows,
       (SELECT count(*) FROM provisioning_events) AS provisioning_rows,
       (SELECT count(customer_id) FROM status_now JOIN assignment_now USING (service_id)
        WHERE status = 'DOWN') AS customers_in_downtime,
       count(*) AS business_outages,
       avg(duration_seconds) AS mean_duration_seconds,
       max(duration_seconds) AS max_duration_seconds
FROM outages_now
WHERE is_business
