WITH known AS (
    SELECT DISTINCT service_id, arrived_at,
           max({'time': time, 'is_down': status IS NOT DISTINCT FROM 'DOWN'})
               FILTER (feed = 'monitoring') OVER w AS report,
           max({'time': time, 'holder': coalesce(customer_id, '')})
               FILTER (feed = 'provisioning') OVER w AS latest
    FROM usable_rows
    WINDOW w AS (PARTITION BY service_id ORDER BY arrived_at)
),
moves AS (
    SELECT service_id, arrived_at AS notified_at,
           CASE WHEN report.is_down THEN nullif(latest.holder, '') END AS listed,
           lag(listed) OVER (PARTITION BY service_id ORDER BY arrived_at) AS was_listed
    FROM known
    QUALIFY listed IS DISTINCT FROM was_listed
)
SELECT listed AS customer_id, service_id, notified_at, 'down' AS notice
FROM moves
WHERE listed IS NOT NULL
UNION ALL
SELECT was_listed, service_id, notified_at, 'cleared' FROM moves WHERE was_listed IS NOT NULL
