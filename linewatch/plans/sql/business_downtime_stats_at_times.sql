WITH requests AS (
    SELECT query_id, make_timestamp(epoch_us(try_cast(query_time AS TIMESTAMPTZ))) AS t
    FROM query_times
    WHERE regexp_full_match(query_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
)
SELECT query_id, count(since) AS business_outages,
       avg(date_diff('second', since, least(until, t))) AS mean_duration_seconds,
       max(date_diff('second', since, least(until, t))) AS max_duration_seconds
FROM requests
LEFT JOIN (FROM attributed WHERE is_business) ON since <= t
WHERE t IS NOT NULL
GROUP BY query_id
