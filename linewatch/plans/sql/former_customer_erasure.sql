SELECT service_id, time,
       if(customer_id IS NULL
          OR bool_or(coalesce(next_time > TIMESTAMP '2025-03-24', true)) OVER (PARTITION BY customer_id),
          customer_id, 'erased') AS customer_id,
       segment
FROM assignments
