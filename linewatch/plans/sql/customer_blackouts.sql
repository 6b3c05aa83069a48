WITH steps AS (
    SELECT customer_id, unnest([since, until]) AS time, unnest([1, -1]) AS held, 0 AS down
    FROM holdings
    UNION ALL
    SELECT customer_id, unnest([slice_start, slice_end]), 0, unnest([1, -1]) FROM slices_now
),
levels AS (
    SELECT DISTINCT customer_id, time,
           sum(held) OVER w >= 2 AND sum(held) OVER w = sum(down) OVER w AS is_dark
    FROM steps
    WHERE time IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY time)
),
switches AS (
    SELECT * FROM levels
    QUALIFY is_dark <> lag(is_dark, 1, false) OVER (PARTITION BY customer_id ORDER BY time)
)
SELECT customer_id, time AS blackout_start,
       lead(time) OVER (PARTITION BY customer_id ORDER BY time) AS blackout_end,
       date_diff('second', blackout_start, blackout_end) AS duration_seconds
FROM switches
QUALIFY is_dark
