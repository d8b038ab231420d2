-- The dimension as it reads back from TSV, where '' and null look the same.
SELECT * REPLACE (
    nullif(iso2, '') AS iso2, nullif(iso3, '') AS iso3, nullif(admin2, '') AS admin2,
    nullif(country_region, '') AS country_region, nullif(combined_key, '') AS combined_key,
    nullif(country_region_map, '') AS country_region_map
)
FROM {dimension}
