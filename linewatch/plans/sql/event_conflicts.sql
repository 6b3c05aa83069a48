SELECT feed, service_id, time, count(DISTINCT [status, customer_id, segment]) AS variants,
       count(*) AS row_count
FROM usable_rows
GROUP BY ALL
HAVING variants > 1
