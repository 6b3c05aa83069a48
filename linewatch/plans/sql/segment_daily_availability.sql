WITH stretches AS (
    SELECT segment, since, least(until, (FROM cutoff)) AS until, false AS is_down FROM holdings
    UNION ALL
    SELECT segment, slice_start, slice_end, true FROM slices_now
),
pieces AS (
    SELECT midnight::DATE AS report_date, segment, is_down,
           date_diff('second', greatest(since, midnight),
                     least(until, midnight + INTERVAL 1 DAY)) AS seconds
    FROM (SELECT *, unnest(generate_series(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
          FROM stretches)
)
SELECT report_date, segment, sum(if(is_down, 0, seconds))::BIGINT AS provisioned_seconds,
       sum(if(is_down, seconds, 0))::BIGINT AS down_seconds,
       1 - down_seconds / provisioned_seconds AS availability
FROM pieces
WHERE seconds > 0
GROUP BY report_date, segment
