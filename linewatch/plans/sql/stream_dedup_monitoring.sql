SELECT DISTINCT service_id, time, status FROM reports
