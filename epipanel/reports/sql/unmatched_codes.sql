-- The codes and names that only one provider has.
SELECT * FROM (
    SELECT DISTINCT coalesce(iso_code, 'missing') AS iso_code, coalesce(location_name, 'missing') AS location_name,
           coalesce(iso3, 'missing') AS iso3, coalesce(country_region, 'missing') AS country_region
    FROM (SELECT DISTINCT iso_code, location_name FROM testing_feed) f
    FULL JOIN (SELECT DISTINCT iso3, country_region FROM {dimension} WHERE iso3 IS NOT NULL) d ON f.iso_code = d.iso3
)
WHERE 'missing' IN (iso_code, location_name, iso3, country_region)
