WITH period_starts AS (
    SELECT DISTINCT customer_id, slice_start AS period_start
    FROM slices_now s
    ANTI JOIN slices_now earlier
      ON earlier.customer_id = s.customer_id
     AND earlier.slice_start < s.slice_start AND earlier.slice_end >= s.slice_start
)
SELECT s.customer_id, period_start, max(slice_end) AS period_end,
       date_diff('second', period_start, max(slice_end)) AS duration_seconds,
       count(DISTINCT service_id) AS services
FROM slices_now s
ASOF JOIN period_starts p ON p.customer_id = s.customer_id AND slice_start >= period_start
GROUP BY s.customer_id, period_start
