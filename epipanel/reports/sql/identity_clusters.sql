-- Codes and names with the least code that a chain of links leads to.
WITH RECURSIVE links AS (
    SELECT iso_code AS code, location_name AS name FROM testing_feed WHERE code IS NOT NULL AND name IS NOT NULL
    UNION
    SELECT iso3, country_region FROM location_lookup WHERE iso3 IS NOT NULL
),
reached(code, other) AS (
    SELECT code, code FROM links
    UNION
    SELECT r.code, b.code FROM reached r JOIN links a ON a.code = r.other JOIN links b ON b.name = a.name
),
roots AS (SELECT code, min(other) AS cluster_code FROM reached GROUP BY code)
SELECT *, count(*) FILTER (node_kind = 'code') OVER (PARTITION BY cluster_code) AS cluster_codes,
       count(*) FILTER (node_kind = 'name') OVER (PARTITION BY cluster_code) AS cluster_names
FROM (
    SELECT 'code' AS node_kind, code AS node_text, cluster_code FROM roots
    UNION
    SELECT 'name', name, cluster_code FROM links JOIN roots USING (code)
)
