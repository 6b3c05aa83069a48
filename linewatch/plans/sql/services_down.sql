SELECT service_id, time AS last_report FROM status_now WHERE status = 'DOWN'
