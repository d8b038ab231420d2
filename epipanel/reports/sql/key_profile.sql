-- Row and key counts of the refresh's tables.
WITH cells AS {confirmed_cells}, locations AS {dimension}, history AS {daily_history},
places AS (SELECT DISTINCT iso3, country_region, province_state FROM locations)
SELECT (SELECT count(DISTINCT (country_region, province_state)) FROM cells) AS series_locations,
       (SELECT count(DISTINCT date) FROM cells) AS series_dates,
       (SELECT count(*) FROM locations) AS dimension_rows,
       (SELECT count(DISTINCT iso3) FROM locations) AS dimension_codes,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(iso3) AS n FROM places GROUP BY iso3)) AS max_locations_per_code,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM places GROUP BY country_region))
           AS max_locations_per_country,
       (SELECT count(*) FROM testing_feed) AS feed_rows,
       (SELECT count(DISTINCT iso_code) FROM testing_feed) AS feed_codes,
       (SELECT count(*) FROM history) AS history_rows,
       (SELECT max(date) FROM history) AS last_date
