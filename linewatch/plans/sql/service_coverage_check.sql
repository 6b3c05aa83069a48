WITH monitored AS (
    SELECT service_id, max(time) AS last_report, max(time) FILTER (status = 'UP') AS last_up
    FROM reports
    WHERE time <= (FROM cutoff)
    GROUP BY ALL
)
SELECT service_id,
       CASE WHEN assigned_at IS NULL THEN 'never_provisioned'
            WHEN customer_id IS NOT NULL AND last_report IS NULL THEN 'unmonitored'
            WHEN customer_id IS NULL AND last_up > assigned_at THEN 'up_without_customer'
       END AS finding,
       customer_id, assigned_at, last_report
FROM monitored
FULL JOIN assignment_now USING (service_id)
WHERE finding IS NOT NULL
