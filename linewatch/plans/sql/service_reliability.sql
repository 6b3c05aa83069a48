WITH observed AS (
    SELECT service_id, date_diff('second', min(time), (FROM cutoff)) AS observed_seconds
    FROM signals
    WHERE time <= (FROM cutoff)
    GROUP BY service_id
)
SELECT service_id, observed_seconds, count(since) AS outages,
       coalesce(sum(duration_seconds), 0)::BIGINT AS down_seconds,
       1 - down_seconds / nullif(observed_seconds, 0) AS availability,
       avg(duration_seconds) FILTER (NOT is_open) AS mean_repair_seconds,
       (observed_seconds - down_seconds) / nullif(count(since), 0) AS mean_between_seconds
FROM observed
LEFT JOIN outages_now USING (service_id)
GROUP BY service_id, observed_seconds
