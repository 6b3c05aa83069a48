SELECT feed, count(r.feed) AS row_count,
       count(service_id) FILTER (time <= (FROM cutoff)) AS usable_rows
FROM (VALUES ('monitoring'), ('provisioning')) feeds(feed)
LEFT JOIN all_rows r USING (feed)
GROUP BY feed
