-- The typed rows of the sound lines of the lookup files.
WITH texts AS (
    SELECT file_id, line_no,
           fields[list_position(header, 'UID')] AS uid,
           fields[list_position(header, 'iso2')] AS iso2,
           fields[list_position(header, 'iso3')] AS iso3,
           fields[list_position(header, 'Admin2')] AS admin2,
           fields[list_position(header, 'Province_State')] AS province_state,
           fields[list_position(header, 'Country_Region')] AS country_region,
           fields[list_position(header, 'Lat')] AS lat,
           fields[list_position(header, 'Long_')] AS lon,
           fields[list_position(header, 'Combined_Key')] AS combined_key,
           fields[list_position(header, 'Population')] AS population
    FROM {shaped_lines}
    WHERE file_kind = 'lookup'
)
SELECT * REPLACE (try_cast(uid AS BIGINT) AS uid, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon,
                  try_cast(population AS BIGINT) AS population)
FROM texts t
WHERE t.uid IS NOT NULL AND t.country_region IS NOT NULL
  AND len([f FOR f IN [t.uid, t.population] IF NOT regexp_full_match(f, '-?[0-9]{1,18}')]) = 0
  AND len([f FOR f IN [t.lat, t.lon]
           IF NOT (regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(f AS DOUBLE)), f IS NULL))]) = 0
