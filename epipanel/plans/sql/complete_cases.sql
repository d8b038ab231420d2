-- The location-days that have all three metrics.
SELECT country_region, province_state, date,
       max(cumulative) FILTER (metric = 'confirmed') AS confirmed,
       max(cumulative) FILTER (metric = 'recovered') AS recovered,
       max(cumulative) FILTER (metric = 'deaths') AS deaths
FROM {case_cells}
GROUP BY ALL
HAVING count(*) = 3
