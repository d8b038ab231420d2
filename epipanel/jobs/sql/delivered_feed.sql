-- The typed rows of the sound lines of the feed files.
WITH texts AS (
    SELECT file_id, line_no,
           fields[list_position(header, 'iso_code')] AS iso_code,
           fields[list_position(header, 'location')] AS location_name,
           fields[list_position(header, 'date')] AS day,
           [CASE WHEN lower(f) <> 'nan' THEN f END
            FOR f IN [fields[list_position(header, 'total_cases')], fields[list_position(header, 'total_tests')]]]
               AS totals
    FROM {shaped_lines}
    WHERE file_kind = 'feed'
)
SELECT file_id, line_no, iso_code, location_name, try_strptime(day, '%Y-%m-%d')::DATE AS date,
       try_cast(totals[1] AS DOUBLE) AS total_cases, try_cast(totals[2] AS DOUBLE) AS total_tests
FROM texts
WHERE day IS NOT DISTINCT FROM strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d')
  AND len([f FOR f IN totals
           IF NOT (regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(f AS DOUBLE)), f IS NULL))]) = 0
