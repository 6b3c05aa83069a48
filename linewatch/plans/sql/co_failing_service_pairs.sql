WITH sizes AS (
    SELECT service_id, count(*) AS size FROM signatures GROUP BY service_id
)
SELECT service_a, service_b, shared_outages,
       shared_outages / (a.size + b.size - shared_outages) AS similarity
FROM co_failing
JOIN sizes a ON a.service_id = service_a
JOIN sizes b ON b.service_id = service_b
WHERE service_a < service_b
