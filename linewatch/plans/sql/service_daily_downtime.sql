SELECT service_id, midnight::DATE AS report_date, count(*) AS outages,
       sum(seconds)::BIGINT AS down_seconds, max(seconds) AS longest_seconds
FROM (SELECT service_id, midnight,
             date_diff('second', greatest(since, midnight),
                       least(until, midnight + INTERVAL 1 DAY)) AS seconds
      FROM (SELECT *, unnest(generate_series(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
            FROM outages_now))
WHERE seconds > 0
GROUP BY ALL
