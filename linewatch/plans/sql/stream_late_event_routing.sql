SELECT time, service_id, status, arrived_at,
       max(time) OVER (ORDER BY epoch_us(arrived_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 HOUR AS watermark_time
FROM reports
QUALIFY time < watermark_time
