-- Views that the statements in this folder share. Times are UTC timestamps without a zone.
WITH cutoff AS (
    SELECT TIMESTAMP '2025-04-10 12:00:00' AS t
),
all_rows AS (
    SELECT feed,
           CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN make_timestamp(epoch_us(try_cast(time AS TIMESTAMPTZ))) END AS time,
           nullif(service_id, '') AS service_id,
           nullif(status, '') AS status,
           nullif(customer_id, '') AS customer_id,
           nullif(customer_segment, '') AS segment,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM (SELECT 'monitoring' AS feed, * FROM monitoring_events
          UNION ALL BY NAME
          SELECT 'provisioning' AS feed, * FROM provisioning_events)
),
usable_rows AS (
    SELECT * FROM all_rows WHERE time IS NOT NULL AND service_id IS NOT NULL
),
reports AS (
    SELECT time, service_id, status, arrived_at FROM usable_rows WHERE feed = 'monitoring'
),
-- The one provisioning row that counts at each instant, and when the next takes over.
assignments AS (
    SELECT *, lead(time) OVER (PARTITION BY service_id ORDER BY time) AS next_time
    FROM (SELECT DISTINCT ON (service_id, time) service_id, time, customer_id, segment
          FROM usable_rows
          WHERE feed = 'provisioning'
          ORDER BY service_id, time, customer_id DESC NULLS LAST, segment DESC NULLS LAST)
),
holdings AS (
    SELECT service_id, customer_id, segment, time AS since,
           lead(time) OVER (PARTITION BY service_id ORDER BY time) AS until
    FROM (SELECT * FROM assignments
          WINDOW w AS (PARTITION BY service_id ORDER BY time)
          QUALIFY customer_id IS DISTINCT FROM lag(customer_id) OVER w
               OR segment IS DISTINCT FROM lag(segment) OVER w)
    QUALIFY customer_id IS NOT NULL
),
-- Whether a service counts as down from each instant at which it reports.
verdicts AS (
    SELECT service_id, time, bool_or(status IS NOT DISTINCT FROM 'DOWN') AS is_down
    FROM reports
    GROUP BY ALL
),
signals AS (
    SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY time, status DESC) AS prev_status
    FROM (SELECT DISTINCT service_id, time, status FROM reports WHERE status IN ('UP', 'DOWN'))
),
transitions AS (
    SELECT service_id,
           row_number() OVER (PARTITION BY service_id, status ORDER BY time) AS period_id,
           if(status = 'DOWN', 'start', 'end') AS edge, time, prev_status
    FROM signals
    WHERE status <> coalesce(prev_status, 'UP')
),
outages AS (
    SELECT s.service_id, s.time AS since, e.time AS until,
           date_diff('second', s.time, e.time) AS duration_seconds
    FROM transitions s
    LEFT JOIN transitions e
      ON e.service_id = s.service_id AND e.period_id = s.period_id AND e.edge = 'end'
    WHERE s.edge = 'start'
),
attributed AS (
    SELECT o.service_id, since, until, a.time AS assigned_at, customer_id, segment,
           coalesce(customer_id IS NOT NULL AND segment = 'BUSINESS', false) AS is_business
    FROM outages o
    ASOF LEFT JOIN assignments a ON a.service_id = o.service_id AND o.since >= a.time
),
signatures AS (
    SELECT DISTINCT service_id, date_trunc('second', since) AS since,
           date_trunc('second', until) AS until
    FROM outages
    WHERE until IS NOT NULL
),
co_failing AS (
    SELECT a.service_id AS service_a, b.service_id AS service_b, count(*) AS shared_outages
    FROM signatures a
    JOIN signatures b ON a.since = b.since AND a.until = b.until AND a.service_id <> b.service_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
-- The views from here on are as of the cut-off.
status_now AS (
    SELECT DISTINCT ON (service_id) service_id, status, time
    FROM reports
    WHERE time <= (FROM cutoff)
    ORDER BY service_id, time DESC, status IS DISTINCT FROM 'DOWN', status NULLS LAST
),
assignment_now AS (
    SELECT DISTINCT ON (service_id) service_id, time AS assigned_at, customer_id, segment
    FROM assignments
    WHERE time <= (FROM cutoff)
    ORDER BY service_id, time DESC
),
outages_now AS (
    SELECT * REPLACE (least(until, (FROM cutoff)) AS until),
           until IS NULL OR until > (FROM cutoff) AS is_open,
           date_diff('second', since, least(until, (FROM cutoff))) AS duration_seconds
    FROM attributed
    WHERE since <= (FROM cutoff)
),
slices_now AS (
    SELECT o.service_id, o.since AS downtime_start, greatest(o.since, h.since) AS slice_start,
           least(o.until, h.until) AS slice_end, h.customer_id, h.segment
    FROM outages_now o
    JOIN holdings h ON h.service_id = o.service_id
    WHERE greatest(o.since, h.since) < least(o.until, h.until)
)
