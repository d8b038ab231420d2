-- New cases and incidence, ranked in each country group and day.
WITH increases AS (
    SELECT lu_id, date, country_group, CASE WHEN population > 0 THEN population END AS people,
           cumulative - max(cumulative) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS new_1,
           cumulative - max(cumulative) OVER (series RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS new_7,
           cumulative - max(cumulative) OVER (series RANGE BETWEEN 14 PRECEDING AND 14 PRECEDING) AS new_14
    FROM {dimension} d JOIN {confirmed_cells} c USING (country_region, province_state)
    WINDOW series AS (PARTITION BY lu_id ORDER BY date - DATE '1970-01-01')
),
rates AS (
    SELECT * EXCLUDE (people), new_7 / 7 AS average_7, new_7 * 100000 / people AS incidence_7,
           new_14 * 100000 / people AS incidence_14
    FROM increases
)
SELECT *, CASE WHEN incidence_7 IS NOT NULL
               THEN rank() OVER (PARTITION BY country_group, date ORDER BY incidence_7 DESC NULLS LAST)
          END AS group_rank
FROM rates
