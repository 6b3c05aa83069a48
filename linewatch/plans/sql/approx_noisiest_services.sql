SELECT service_id, count(*) AS down_reports, (sum(count(*)) OVER ())::BIGINT AS total_down_reports
FROM reports
WHERE status = 'DOWN'
GROUP BY service_id
QUALIFY down_reports * 1000 >= total_down_reports
