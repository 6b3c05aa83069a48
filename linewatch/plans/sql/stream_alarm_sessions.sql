WITH alarms AS (
    SELECT service_id, time,
           time > lag(time) OVER (PARTITION BY service_id ORDER BY time) + INTERVAL 600 SECOND AS is_new
    FROM reports
    WHERE status = 'DOWN'
)
SELECT service_id, min(time) AS first_alarm, max(time) AS last_alarm, count(*) AS alarms
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY service_id ORDER BY time) AS burst
      FROM alarms)
GROUP BY service_id, burst
