WITH RECURSIVE reachable AS (
    SELECT service_a AS service_id, service_b AS other FROM co_failing
    UNION
    SELECT service_id, service_b FROM reachable JOIN co_failing ON service_a = other
)
SELECT service_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY service_id
