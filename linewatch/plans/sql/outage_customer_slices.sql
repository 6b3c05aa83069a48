SELECT service_id, downtime_start, slice_start, slice_end,
       date_diff('second', slice_start, slice_end) AS duration_seconds, customer_id, segment
FROM slices_now
