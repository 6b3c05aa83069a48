SELECT customer_id,
       sum(date_diff('second', greatest(slice_start, day),
                     least(slice_end, day + INTERVAL 1 DAY)))::BIGINT AS down_seconds,
       sum(if(isodow(day) > 5, 0,
              greatest(0, date_diff('second', greatest(slice_start, day + INTERVAL 8 HOUR),
                                    least(slice_end, day + INTERVAL 18 HOUR)))))::BIGINT AS office_seconds
FROM (SELECT *, unnest(generate_series(slice_start::DATE, slice_end::DATE, INTERVAL 1 DAY)) AS day
      FROM slices_now
      WHERE segment = 'BUSINESS')
GROUP BY customer_id
