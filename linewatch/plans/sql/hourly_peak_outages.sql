WITH steps AS (
    SELECT unnest([since, until]) AS time, unnest([1, -1]) AS step FROM outages_now
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', min(since)), (FROM cutoff), INTERVAL 1 HOUR)), 0
    FROM outages_now
)
SELECT date_trunc('hour', time) AS hour_start, max(down)::BIGINT AS peak_down,
       first(time ORDER BY down DESC, time) AS peak_at
FROM (SELECT time, sum(step) OVER (ORDER BY time) AS down FROM steps)
WHERE time < (FROM cutoff)
GROUP BY ALL
