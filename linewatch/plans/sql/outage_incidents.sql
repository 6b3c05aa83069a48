WITH RECURSIVE finished AS (
    SELECT *, row_number() OVER (ORDER BY since, service_id) AS id
    FROM outages
    WHERE until IS NOT NULL
),
relapses AS (
    SELECT id AS a, lead(id) OVER w AS b
    FROM finished
    WINDOW w AS (PARTITION BY service_id ORDER BY since)
    QUALIFY lead(since) OVER w <= until + INTERVAL 300 SECOND
),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM finished x
    JOIN finished y ON date_trunc('second', x.since) = date_trunc('second', y.since)
                   AND date_trunc('second', x.until) = date_trunc('second', y.until)
    UNION ALL SELECT a, b FROM relapses
    UNION ALL SELECT b, a FROM relapses
),
reachable AS (
    SELECT id, id AS origin FROM finished ANTI JOIN relapses ON b = id
    UNION
    SELECT b, origin FROM reachable JOIN links ON a = id WHERE b > origin
)
SELECT min(since) AS incident_start, arg_min(service_id, id) AS first_service_id,
       max(until) AS incident_end, count(*) AS outages, count(DISTINCT service_id) AS services
FROM finished
JOIN (SELECT id, min(origin) AS incident FROM reachable GROUP BY id) USING (id)
GROUP BY incident
