SELECT service_id, status FROM status_now
