SELECT service_id, time AS gap_start, coalesce(next_time, (FROM cutoff)) AS gap_end,
       date_diff('second', time, coalesce(next_time, (FROM cutoff))) AS gap_seconds,
       next_time IS NULL AS ongoing, is_down AS was_down
FROM (SELECT *, lead(time) OVER (PARTITION BY service_id ORDER BY time) AS next_time
      FROM verdicts
      WHERE time <= (FROM cutoff))
WHERE date_diff('second', time, coalesce(next_time, (FROM cutoff))) > 36 * 3600
