WITH clock AS (
    SELECT max(time) FROM reports
)
SELECT (FROM clock) AS as_of, count(*) AS business_outages,
       avg(seconds) AS mean_duration_seconds, max(seconds) AS max_duration_seconds
FROM (SELECT date_diff('second', since, coalesce(until, (FROM clock))) AS seconds
      FROM attributed
      WHERE is_business)
