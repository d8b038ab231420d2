-- The 16-column history per province, with only the rows that show something.
WITH counts AS (
    SELECT country_region, province_state, date,
           coalesce(max(cumulative) FILTER (metric = 'confirmed'), 0) AS confirmed,
           coalesce(max(cumulative) FILTER (metric = 'recovered'), 0) AS recovered,
           coalesce(max(cumulative) FILTER (metric = 'deaths'), 0) AS deaths
    FROM {detailed_cells}
    GROUP BY ALL
),
ids AS (SELECT country_region, province_state, min(lu_id) AS lu_id FROM {dimension} GROUP BY ALL),
identified AS (
    SELECT coalesce(lu_id, -1) AS lu_id, country_region, province_state, date,
           confirmed, confirmed - deaths - recovered AS active, deaths, recovered
    FROM counts LEFT JOIN ids USING (country_region, province_state)
)
SELECT *,
       lag(confirmed, 1, 0) OVER series AS lag_1_confirmed, lag(recovered, 1, 0) OVER series AS lag_1_recovered,
       lag(deaths, 1, 0) OVER series AS lag_1_deaths, lag(active, 1, 0) OVER series AS lag_1_active,
       lag(confirmed, 7, 0) OVER series AS lag_7_confirmed, lag(recovered, 7, 0) OVER series AS lag_7_recovered,
       lag(deaths, 7, 0) OVER series AS lag_7_deaths, lag(active, 7, 0) OVER series AS lag_7_active
FROM identified
WINDOW series AS (PARTITION BY country_region, province_state ORDER BY date)
QUALIFY confirmed > 0 OR recovered > 0 OR deaths > 0 OR active > 0
