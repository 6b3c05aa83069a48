SELECT customer_id, service_id, segment
FROM status_now
JOIN assignment_now USING (service_id)
WHERE status = 'DOWN' AND customer_id IS NOT NULL
