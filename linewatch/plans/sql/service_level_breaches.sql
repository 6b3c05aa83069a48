WITH stretches AS (
    SELECT customer_id, service_id, segment, since, least(until, (FROM cutoff)) AS until,
           false AS is_down
    FROM holdings
    UNION ALL
    SELECT customer_id, service_id, segment, slice_start, slice_end, true FROM slices_now
),
pieces AS (
    SELECT customer_id, service_id, first_day::DATE AS month, is_down,
           date_diff('second', greatest(since, first_day),
                     least(until, first_day + INTERVAL 1 MONTH)) AS seconds
    FROM (SELECT *, unnest(generate_series(date_trunc('month', since)::TIMESTAMP, until,
                                           INTERVAL 1 MONTH)) AS first_day
          FROM stretches
          WHERE segment = 'BUSINESS')
)
SELECT customer_id, service_id, month, sum(if(is_down, 0, seconds))::BIGINT AS held_seconds,
       sum(if(is_down, seconds, 0))::BIGINT AS down_seconds,
       1 - down_seconds / held_seconds AS availability,
       down_seconds - held_seconds // 1000 AS excess_seconds
FROM pieces
WHERE seconds > 0
GROUP BY customer_id, service_id, month
HAVING excess_seconds > 0
