-- The four checks that gate a refresh.
WITH locations AS {dimension},
checks AS (
    SELECT 'same_keys' AS check_name, count(*) AS observed, 0::BIGINT AS expected
    FROM (SELECT 1 FROM {case_cells} GROUP BY country_region, province_state, date HAVING count(*) < 3)
    UNION ALL
    SELECT 'lookup_coverage', count(*), 0
    FROM (SELECT DISTINCT country_region, province_state FROM {confirmed_cells}) s
    WHERE 1 <> (SELECT count(*) FROM locations l
                WHERE l.country_region = s.country_region AND l.province_state = s.province_state)
    UNION ALL
    SELECT 'single_group', count(*), 0
    FROM locations l
    WHERE 1 < (SELECT count(*) FROM country_groups g WHERE g.iso2 IS NOT DISTINCT FROM l.iso2)
    UNION ALL
    SELECT 'null_iso3', count(*), 2 FROM locations WHERE iso3 IS NULL
)
SELECT *, observed = expected AS passed FROM checks
