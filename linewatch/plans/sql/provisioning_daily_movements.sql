SELECT *, (sum(activations - cancellations) OVER (ORDER BY event_date))::BIGINT AS active_services
FROM (SELECT time::DATE AS event_date,
             count(*) FILTER (old_customer IS NULL AND customer_id IS NOT NULL) AS activations,
             count(*) FILTER (old_customer IS NOT NULL AND customer_id IS NULL) AS cancellations,
             count(*) FILTER (old_customer <> customer_id) AS transfers,
             count(*) FILTER (old_customer = customer_id
                              AND old_segment IS DISTINCT FROM segment) AS segment_changes
      FROM (SELECT *, lag(customer_id) OVER w AS old_customer, lag(segment) OVER w AS old_segment
            FROM assignments
            WINDOW w AS (PARTITION BY service_id ORDER BY time))
      GROUP BY ALL)
