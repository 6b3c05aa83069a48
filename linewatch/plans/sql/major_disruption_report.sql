WITH spans AS (
    SELECT customer_id, since, until, 1 AS held, 0 AS down FROM holdings
    UNION ALL
    SELECT customer_id, slice_start, slice_end, 0, 1 FROM slices_now
),
states AS (
    SELECT customer_id, time, lead(time) OVER w AS next_time,
           (sum(sum(held)) OVER w > 0)::INT AS holds, (sum(sum(down)) OVER w > 0)::INT AS is_down
    FROM (SELECT customer_id, date_trunc('second', since) AS time, held, down FROM spans
          UNION ALL
          SELECT customer_id, date_trunc('second', until), -held, -down FROM spans)
    WHERE time IS NOT NULL
    GROUP BY customer_id, time
    WINDOW w AS (PARTITION BY customer_id ORDER BY time)
),
levels AS (
    SELECT time, sum(sum(more_down)) OVER (ORDER BY time) AS down,
           sum(sum(more_holders)) OVER (ORDER BY time) AS holders
    FROM (SELECT time, holds - lag(holds, 1, 0) OVER w AS more_holders,
                 is_down - lag(is_down, 1, 0) OVER w AS more_down
          FROM states
          WINDOW w AS (PARTITION BY customer_id ORDER BY time))
    GROUP BY time
),
disruptions AS (
    SELECT time AS disruption_start, lead(time) OVER (ORDER BY time) AS disruption_end
    FROM (SELECT time, 20 * down > holders AS is_major FROM levels
          QUALIFY is_major <> lag(is_major, 1, false) OVER (ORDER BY time))
    QUALIFY is_major AND date_diff('second', disruption_start, disruption_end) >= 900
)
SELECT disruption_start, disruption_end,
       (SELECT max(down) FROM levels l
        WHERE l.time >= disruption_start AND l.time < disruption_end)::BIGINT AS peak_customers,
       count(DISTINCT customer_id) AS customers,
       sum(date_diff('second', greatest(time, disruption_start), least(next_time, disruption_end)))::BIGINT
           AS customer_seconds
FROM disruptions
JOIN states ON is_down = 1 AND time < disruption_end AND next_time > disruption_start
GROUP BY disruption_start, disruption_end
