WITH known AS (
    SELECT DISTINCT service_id, time, status
    FROM reports
    WHERE status IN ('UP', 'DOWN') AND greatest(time, arrived_at) <= (FROM cutoff)
),
known_starts AS (
    SELECT * FROM known
    QUALIFY status = 'DOWN'
        AND lag(status, 1, 'UP') OVER (PARTITION BY service_id ORDER BY time, status DESC) = 'UP'
),
known_outages AS (
    SELECT s.service_id, s.time AS since, coalesce(up.time, (FROM cutoff)) AS old_end
    FROM known_starts s
    ASOF LEFT JOIN (FROM known WHERE status = 'UP') up
      ON up.service_id = s.service_id AND s.time < up.time
)
SELECT service_id, since AS downtime_start,
       CASE WHEN old_end IS NULL THEN 'added' WHEN until IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_end, until AS new_end
FROM known_outages
FULL JOIN outages_now USING (service_id, since)
WHERE old_end IS DISTINCT FROM until
