SELECT service_id, max(starts) AS peak_starts, first(since ORDER BY starts DESC, since) AS peak_at,
       min(since) FILTER (starts >= 5) AS first_flap_at, count(*) AS outages
FROM (SELECT service_id, since,
             count(*) OVER (PARTITION BY service_id ORDER BY epoch_us(since)
                            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS starts
      FROM outages_now)
GROUP BY service_id
HAVING max(starts) >= 5
