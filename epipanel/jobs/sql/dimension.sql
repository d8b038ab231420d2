-- The lookup rows that have a series, with map name and country group.
SELECT l.*,
       coalesce(a.country_region_map, l.country_region) AS country_region_map,
       coalesce((SELECT min(g.country_group) FROM country_groups g WHERE g.iso2 IS NOT DISTINCT FROM l.iso2), '')
           AS country_group
FROM {numbered_lookup} l
JOIN (SELECT DISTINCT country_region, province_state FROM {confirmed_cells}) s
    ON s.country_region = l.country_region AND s.province_state = l.province_state
LEFT JOIN map_aliases a ON a.country_region = l.country_region
