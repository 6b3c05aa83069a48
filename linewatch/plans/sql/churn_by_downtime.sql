WITH span AS (
    SELECT t - INTERVAL 28 DAY AS opening, t - INTERVAL 14 DAY AS landmark, t FROM cutoff
),
holders AS (
    SELECT service_id, customer_id
    FROM assignments, span
    WHERE customer_id IS NOT NULL
      AND time <= landmark AND landmark < coalesce(next_time, 'infinity')
),
tenures AS (
    SELECT h.service_id,
           max(a.next_time) FILTER (a.time <= landmark) AS held_since,
           count(*) FILTER (a.time > landmark AND a.time <= t) > 0 AS is_lost
    FROM span, holders h
    LEFT JOIN (SELECT service_id, customer_id, time, next_time FROM assignments
               UNION ALL
               SELECT service_id, NULL, TIMESTAMP '-infinity', min(time)
               FROM assignments
               GROUP BY service_id) a
      ON a.service_id = h.service_id AND a.customer_id IS DISTINCT FROM h.customer_id
    GROUP BY h.service_id
),
felt AS (
    SELECT service_id, is_lost,
           coalesce(sum(greatest(0, date_diff('second', greatest(since, held_since, opening),
                                              least(until, landmark))))
                        FILTER (since IS NOT NULL), 0) AS seconds
    FROM span, tenures
    LEFT JOIN outages_now USING (service_id)
    GROUP BY service_id, is_lost
)
SELECT CASE WHEN seconds = 0 THEN 'none' WHEN seconds < 3600 THEN 'under_an_hour'
            WHEN seconds < 86400 THEN 'under_a_day' ELSE 'a_day_or_more' END AS downtime,
       count(*) AS services, count(*) FILTER (is_lost) AS lost_services,
       lost_services / services AS churn_rate
FROM felt
GROUP BY downtime
