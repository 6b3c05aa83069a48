WITH requests AS (
    SELECT query_id, make_timestamp(epoch_us(try_cast(query_time AS TIMESTAMPTZ))) AS t
    FROM query_times
    WHERE regexp_full_match(query_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
)
SELECT query_id, customer_id, a.service_id, segment
FROM requests
JOIN assignments a ON a.time <= t AND t < coalesce(next_time, 'infinity')
ASOF JOIN verdicts v ON v.service_id = a.service_id AND t >= v.time
WHERE is_down AND customer_id IS NOT NULL
