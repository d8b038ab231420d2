-- The cells of the sound lines of the sound wide files.
SELECT file_id, line_no, metric, fields[2] AS country_region, fields[1] AS province_state, unnest(days) AS date,
       unnest([try_cast(split_part(f, '.', 1) AS BIGINT) FOR f IN fields[5:]]) AS cumulative
FROM {shaped_lines} l JOIN {wide_headers} h USING (file_id)
WHERE list_unique(days) = len(days)
  AND len([f FOR f IN fields[5:] IF NOT regexp_full_match(f, '-?[0-9]{1,18}(\.0)?')]) = 0
