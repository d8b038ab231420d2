-- Closing counts and increases per country and week.
WITH days AS (
    SELECT country_region, date,
           coalesce(sum(cumulative) FILTER (metric = 'confirmed'), 0)::BIGINT AS confirmed,
           coalesce(sum(cumulative) FILTER (metric = 'recovered'), 0)::BIGINT AS recovered,
           coalesce(sum(cumulative) FILTER (metric = 'deaths'), 0)::BIGINT AS deaths
    FROM {case_cells}
    GROUP BY ALL
),
weeks AS (
    SELECT country_region, date_trunc('week', date)::DATE AS week_start, count(*) AS days,
           last(confirmed ORDER BY date) AS confirmed, last(recovered ORDER BY date) AS recovered,
           last(deaths ORDER BY date) AS deaths
    FROM days
    GROUP BY ALL
)
SELECT *, confirmed - lag(confirmed, 1, 0) OVER country AS new_confirmed,
       recovered - lag(recovered, 1, 0) OVER country AS new_recovered,
       deaths - lag(deaths, 1, 0) OVER country AS new_deaths
FROM weeks
WINDOW country AS (PARTITION BY country_region ORDER BY week_start)
