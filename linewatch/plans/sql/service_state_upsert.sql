SELECT service_id, status, status_time, customer_id, segment, a.time AS assigned_at
FROM (SELECT DISTINCT ON (service_id) service_id, status, time AS status_time
      FROM reports
      ORDER BY service_id, time DESC, status IS DISTINCT FROM 'DOWN', status NULLS LAST)
FULL JOIN (FROM assignments WHERE next_time IS NULL) a USING (service_id)
