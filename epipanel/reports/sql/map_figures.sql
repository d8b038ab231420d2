-- Current counts and rates per map name.
SELECT country_region_map, count(*) AS locations, sum(confirmed)::BIGINT AS confirmed, sum(active)::BIGINT AS active,
       sum(deaths)::BIGINT AS deaths, (sum(population) FILTER (population > 0))::BIGINT AS population,
       100000 * sum(confirmed) FILTER (population > 0) / sum(population) FILTER (population > 0) AS confirmed_per_100k,
       100000 * sum(active) FILTER (population > 0) / sum(population) FILTER (population > 0) AS active_per_100k,
       100000 * sum(deaths) FILTER (population > 0) / sum(population) FILTER (population > 0) AS deaths_per_100k
FROM {snapshot} s JOIN {dimension} d USING (lu_id)
GROUP BY ALL
