SELECT time::DATE AS event_date, count(*) AS reports,
       count(*) FILTER (status = 'DOWN') AS down_reports, count(DISTINCT service_id) AS services
FROM (SELECT DISTINCT time, service_id, status FROM reports)
GROUP BY ALL
