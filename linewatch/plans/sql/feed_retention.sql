WITH expired AS (
    SELECT * EXCLUDE (arrived_at) FROM usable_rows WHERE time <= TIMESTAMP '2025-03-24'
),
beginnings AS (
    SELECT DISTINCT ON (service_id) *
    FROM expired e
    WHERE status = 'DOWN' AND time >= (
        SELECT coalesce(max(time), '-infinity') FROM expired
        WHERE service_id = e.service_id AND status = 'UP')
    ORDER BY service_id, time
)
SELECT * EXCLUDE (arrived_at) FROM usable_rows WHERE time > TIMESTAMP '2025-03-24'
UNION ALL (
    FROM beginnings
    UNION (SELECT DISTINCT ON (service_id) * FROM expired WHERE feed = 'monitoring'
           ORDER BY service_id, time DESC, status IS DISTINCT FROM 'DOWN', status NULLS LAST)
    UNION
    SELECT 'provisioning', a.time, a.service_id, NULL, a.customer_id, a.segment
    FROM (SELECT service_id, time FROM beginnings
          UNION SELECT service_id, TIMESTAMP '2025-03-24' FROM expired) needed
    ASOF JOIN assignments a ON a.service_id = needed.service_id AND needed.time >= a.time
)
