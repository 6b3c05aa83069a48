WITH buckets AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, since) AS bucket_start,
           count(DISTINCT service_id) AS services
    FROM outages_now
    GROUP BY ALL
)
SELECT b.bucket_start, b.services, coalesce(sum(earlier.services), 0) / 144 AS baseline
FROM buckets b
LEFT JOIN buckets earlier
  ON earlier.bucket_start >= b.bucket_start - INTERVAL 1 DAY AND earlier.bucket_start < b.bucket_start
WHERE b.services >= 5 AND b.bucket_start >= (SELECT min(bucket_start) FROM buckets) + INTERVAL 1 DAY
GROUP BY b.bucket_start, b.services
HAVING b.services * 144 > 5 * coalesce(sum(earlier.services), 0)
