SELECT feed, service_id, count(*) AS row_count,
       count(*) FILTER (time < newest) AS out_of_order_rows,
       max(date_diff('second', time, newest)) AS max_behind_seconds
FROM (SELECT *, max(time) OVER (PARTITION BY feed, service_id ORDER BY epoch_us(arrived_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM usable_rows)
GROUP BY ALL
HAVING out_of_order_rows > 0
