-- The join keys that occur more than once.
SELECT relation, key_1, key_2, count(*) AS row_count
FROM (
    SELECT relation, country_region AS key_1, coalesce(province_state, '') AS key_2
    FROM (
        SELECT 'wide_confirmed' AS relation, country_region, province_state FROM wide_confirmed
        UNION ALL SELECT 'wide_recovered', country_region, province_state FROM wide_recovered
        UNION ALL SELECT 'wide_deaths', country_region, province_state FROM wide_deaths
        UNION ALL SELECT 'location_lookup', country_region, province_state FROM location_lookup
    )
    WHERE country_region IS NOT NULL
    UNION ALL SELECT 'country_groups', iso2, '' FROM country_groups
    UNION ALL SELECT 'dimension', iso3, '' FROM {dimension} WHERE iso3 IS NOT NULL
    UNION ALL SELECT 'testing_feed', iso_code, report_date FROM {usable_feed}
)
GROUP BY ALL
HAVING count(*) > 1
