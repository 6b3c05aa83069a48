SELECT feed, arrived_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) - count(time) AS bad_time_rows,
       count(*) - count(service_id) AS no_service_rows,
       count(*) - count(*) FILTER (CASE
           WHEN feed = 'monitoring' THEN status IN ('UP', 'DOWN')
           WHEN customer_id IS NULL THEN segment IS NULL
           ELSE segment IN ('BUSINESS', 'RESIDENTIAL') END) AS bad_value_rows,
       count(DISTINCT service_id) AS services, min(time) AS first_time, max(time) AS last_time
FROM all_rows
GROUP BY ALL
