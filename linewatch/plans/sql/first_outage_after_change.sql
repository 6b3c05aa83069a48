SELECT h.service_id, h.since AS changed_at, h.customer_id, min(o.since) AS downtime_start,
       date_diff('second', h.since, min(o.since)) AS delay_seconds
FROM holdings h
LEFT JOIN outages_now o
  ON o.service_id = h.service_id AND o.since BETWEEN h.since AND h.since + INTERVAL 1 HOUR
WHERE h.since <= (FROM cutoff)
GROUP BY h.service_id, h.since, h.customer_id
