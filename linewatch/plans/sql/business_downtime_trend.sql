WITH business AS (
    SELECT since::DATE AS began, duration_seconds FROM outages_now WHERE is_business
),
days AS (
    SELECT unnest(generate_series(min(began), (FROM cutoff), INTERVAL 1 DAY))::DATE AS start_date
    FROM business
)
SELECT start_date, count(*) FILTER (began = start_date) AS outages,
       avg(duration_seconds) FILTER (began = start_date) AS mean_day_seconds,
       avg(duration_seconds) FILTER (began > start_date - 7) AS mean_week_seconds,
       avg(duration_seconds) AS mean_to_date_seconds
FROM days
JOIN business ON began <= start_date
GROUP BY start_date
