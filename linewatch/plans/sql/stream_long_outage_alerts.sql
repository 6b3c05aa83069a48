SELECT service_id, since AS downtime_start, since + INTERVAL 4 HOUR AS alert_at, until AS resolved_at
FROM outages
WHERE coalesce(until, (SELECT max(time) FROM reports)) >= alert_at
