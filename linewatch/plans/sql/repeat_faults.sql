SELECT until::DATE AS repair_date, count(*) AS repairs, count(*) FILTER (failed_again) AS repeats,
       count(DISTINCT service_id) AS services,
       count(DISTINCT service_id) FILTER (failed_again) AS repeat_services,
       repeat_services / services AS repeat_rate
FROM (SELECT *, lead(since) OVER (PARTITION BY service_id ORDER BY since)
                <= until + INTERVAL 7 DAY AS failed_again
      FROM outages)
WHERE until + INTERVAL 7 DAY <= (FROM cutoff)
GROUP BY repair_date
