SELECT segment, len(sorted) AS outages,
       sorted[(50 * len(sorted) + 99) // 100] AS p50_seconds,
       sorted[(90 * len(sorted) + 99) // 100] AS p90_seconds,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_seconds
FROM (SELECT segment, list(duration_seconds ORDER BY duration_seconds) AS sorted
      FROM outages_now
      WHERE customer_id IS NOT NULL
      GROUP BY segment)
