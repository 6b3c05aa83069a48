-- DuckDB maps case letter by letter, so the sharp s is spelled out first.
WITH spellings AS (
    SELECT id_kind, spelling, upper(replace(trim(spelling, ' '), 'ß', 'SS')) AS folded,
           count(*) FILTER (feed = 'monitoring') AS monitoring_rows,
           count(*) FILTER (feed = 'provisioning') AS provisioning_rows
    FROM (SELECT feed, 'service' AS id_kind, service_id AS spelling FROM all_rows
          UNION ALL
          SELECT feed, 'customer', customer_id FROM all_rows)
    WHERE trim(spelling, ' ') <> ''
    GROUP BY ALL
)
SELECT id_kind, spelling,
       first(spelling) OVER (PARTITION BY id_kind, folded
                             ORDER BY monitoring_rows + provisioning_rows DESC,
                                      spelling <> trim(spelling, ' '), spelling DESC) AS canonical_id,
       monitoring_rows, provisioning_rows
FROM spellings
QUALIFY spelling <> canonical_id
