SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY duration_seconds) AS still_down_share
FROM (SELECT duration_seconds,
             (sum(count(*)) OVER (ORDER BY duration_seconds DESC))::BIGINT AS at_risk,
             count(*) FILTER (NOT is_open) AS recovered
      FROM outages_now
      WHERE is_business
      GROUP BY duration_seconds)
WHERE recovered > 0
