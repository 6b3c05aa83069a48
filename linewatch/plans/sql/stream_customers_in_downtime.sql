SELECT customer_id, service_id, segment, last_report
FROM (SELECT service_id, max(time) AS last_report
      FROM verdicts
      GROUP BY service_id
      HAVING arg_max(is_down, time))
JOIN assignments USING (service_id)
WHERE next_time IS NULL AND customer_id IS NOT NULL
