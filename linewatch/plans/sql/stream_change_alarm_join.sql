SELECT a.service_id, a.time AS provisioned_at, count(*) AS alarms, min(v.time) AS first_alarm
FROM assignments a
JOIN verdicts v
  ON v.service_id = a.service_id AND v.time BETWEEN a.time AND a.time + INTERVAL 900 SECOND
WHERE is_down
GROUP BY ALL
