WITH files AS (
    SELECT *, len(list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'),
                              lambda line: trim(line, ' ') <> '')) - 1 AS data_lines
    FROM (SELECT 'monitoring' AS feed, * FROM monitoring_files
          UNION ALL
          SELECT 'provisioning', * FROM provisioning_files)
)
SELECT feed, file_id, first(file_id) OVER w AS original_id,
       date_diff('second', first(arrived_at) OVER w, arrived_at) AS later_by_seconds, data_lines
FROM files
WHERE data_lines > 0
WINDOW w AS (PARTITION BY feed, content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_id
