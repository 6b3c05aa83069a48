SELECT r.time, r.service_id, status, customer_id,
       CASE WHEN customer_id IS NOT NULL THEN segment END AS segment
FROM reports r
ASOF LEFT JOIN assignments a ON a.service_id = r.service_id AND r.time >= a.time
