SELECT o.service_id, since AS downtime_start, until AS downtime_end, duration_seconds,
       count(*) AS down_reports
FROM (FROM signals WHERE status = 'DOWN') s
ASOF JOIN outages o ON o.service_id = s.service_id AND s.time >= since
WHERE until IS NOT NULL
GROUP BY ALL
