SELECT o.service_id, since AS downtime_start, min(arrived_at) AS known_at,
       greatest(date_diff('second', since, known_at), 0) AS delay_seconds,
       coalesce(until <= known_at, false) AS over_when_known
FROM (SELECT * FROM reports WHERE status = 'DOWN') r
ASOF JOIN outages o ON o.service_id = r.service_id AND r.time >= o.since
GROUP BY o.service_id, since, until
