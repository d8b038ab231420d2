-- How the day columns of each wide file differ from those of the file before it.
WITH files AS (
    SELECT file_id, metric, len(days) AS headers, list_distinct(days) AS own,
           coalesce(lag(list_distinct(days)) OVER (PARTITION BY metric ORDER BY file_id), []) AS previous
    FROM {wide_headers}
)
SELECT file_id, metric, len(own) AS days, list_min(own) AS first_date, list_max(own) AS last_date,
       headers - len(own) AS bad_headers,
       len([d FOR d IN own IF NOT list_contains(previous, d)]) AS days_added,
       len([d FOR d IN previous IF NOT list_contains(own, d)]) AS days_removed
FROM files
