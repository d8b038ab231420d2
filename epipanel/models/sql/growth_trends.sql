-- The least-squares line of the logarithm of confirmed cases, per location and month.
WITH points AS (
    SELECT country_region, province_state, date_trunc('month', date)::DATE AS month_start, day(date) AS x,
           ln(cumulative) AS y
    FROM {confirmed_cells}
    WHERE cumulative > 0
)
SELECT country_region, province_state, month_start, count(*) AS points,
       exp(covar_pop(x, y) / var_pop(x)) AS daily_factor,
       exp(avg(y) + covar_pop(x, y) / var_pop(x) * (max(x) - avg(x))) AS fitted_last
FROM points
GROUP BY ALL
HAVING count(*) >= 7
