SELECT feed,
       CASE WHEN seconds < 0 THEN 'ahead_of_time' WHEN seconds < 600 THEN 'under_ten_minutes'
            WHEN seconds < 3600 THEN 'under_an_hour' WHEN seconds < 86400 THEN 'under_a_day'
            WHEN seconds < 604800 THEN 'under_a_week' ELSE 'a_week_or_more' END AS delay,
       count(*) AS row_count, max(seconds) AS max_delay_seconds,
       sum(row_count) OVER (PARTITION BY feed ORDER BY max_delay_seconds)
           / sum(row_count) OVER (PARTITION BY feed) AS share_arrived
FROM (SELECT feed, date_diff('second', time, arrived_at) AS seconds FROM usable_rows)
GROUP BY feed, delay
