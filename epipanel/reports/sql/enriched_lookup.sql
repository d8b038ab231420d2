-- The lookup, the aliases and the groups in full outer joins.
WITH aliased AS (
    SELECT CASE WHEN lu_id IS NULL THEN 'alias_only' ELSE 'lookup' END AS origin, *
    FROM {numbered_lookup} l FULL JOIN map_aliases USING (country_region)
)
SELECT coalesce(origin, 'group_only') AS origin, lu_id, coalesce(a.iso2, g.iso2) AS iso2, country_region,
       province_state, coalesce(country_region_map, country_region) AS country_region_map,
       coalesce(country_group, '') AS country_group
FROM aliased a FULL JOIN country_groups g ON a.iso2 IS NOT DISTINCT FROM g.iso2
