WITH questions AS (
    SELECT inquiry_id, customer_id,
           make_timestamp(epoch_us(try_cast(query_time AS TIMESTAMPTZ))) AS t
    FROM customer_inquiries
    WHERE customer_id <> '' AND t IS NOT NULL
      AND regexp_full_match(query_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
),
answers AS (
    SELECT inquiry_id, count(a.service_id) AS active_services,
           count(*) FILTER (is_down) AS down_services
    FROM questions q
    LEFT JOIN assignments a
      ON a.customer_id = q.customer_id AND a.time <= t AND t < coalesce(next_time, 'infinity')
    ASOF LEFT JOIN verdicts v ON v.service_id = a.service_id AND t >= v.time
    GROUP BY inquiry_id
)
SELECT inquiry_id, active_services, down_services
FROM customer_inquiries
LEFT JOIN answers USING (inquiry_id)
