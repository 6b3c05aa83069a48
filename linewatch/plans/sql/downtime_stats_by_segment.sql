SELECT ['segment_week', 'segment', 'week', 'all'][grouping(segment, week_start) + 1] AS grouping_level,
       segment, week_start, count(*) AS outages, count(DISTINCT customer_id) AS customers,
       avg(duration_seconds) AS mean_duration_seconds, max(duration_seconds) AS max_duration_seconds
FROM (SELECT *, date_trunc('week', since)::DATE AS week_start FROM outages_now)
WHERE customer_id IS NOT NULL
GROUP BY CUBE (segment, week_start)
HAVING count(*) > 0
