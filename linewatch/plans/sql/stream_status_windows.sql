SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS reports,
       count(*) FILTER (status = 'UP') AS up_reports,
       count(*) FILTER (status = 'DOWN') AS down_reports,
       count(*) - up_reports - down_reports AS other_reports,
       down_reports / count(*) AS down_share
FROM (SELECT status,
             time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM reports)
GROUP BY window_start
