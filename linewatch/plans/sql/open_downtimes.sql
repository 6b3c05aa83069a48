SELECT o.service_id, since AS downtime_start,
       (SELECT max(time) FROM signals s
        WHERE s.service_id = o.service_id AND time <= (FROM cutoff)) AS last_down_report,
       duration_seconds AS open_seconds, a.customer_id, a.segment
FROM outages_now o
LEFT JOIN assignment_now a ON a.service_id = o.service_id AND a.customer_id IS NOT NULL
WHERE is_open
