-- The days with far more new cases than the days around them.
WITH increases AS (
    SELECT country_region, province_state, date, cumulative - lag(cumulative) OVER series AS new_cases,
           row_number() OVER series AS place
    FROM {confirmed_cells}
    WINDOW series AS (PARTITION BY country_region, province_state ORDER BY date)
)
SELECT country_region, province_state, date, new_cases,
       median(new_cases) OVER (days ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING EXCLUDE CURRENT ROW) AS baseline,
       place - 1 - max(place) FILTER (new_cases IS DISTINCT FROM 0)
           OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stalled_days
FROM increases
WINDOW days AS (PARTITION BY country_region, province_state ORDER BY date)
QUALIFY new_cases >= 50 AND new_cases > 5 * baseline
