-- The ten fastest-growing countries of each date.
WITH countries AS (
    SELECT date, country_region, sum(confirmed)::BIGINT AS confirmed, sum(lag_7_confirmed)::BIGINT AS lag_7_confirmed
    FROM {daily_history}
    GROUP BY ALL
)
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY confirmed / lag_7_confirmed DESC, country_region))::INT
           AS growth_rank,
       country_region, confirmed, lag_7_confirmed, pow(confirmed / lag_7_confirmed, 1 / 7) - 1 AS growth_week,
       CASE WHEN confirmed > lag_7_confirmed THEN 7 * ln(2) / ln(confirmed / lag_7_confirmed) END AS doubling_days
FROM countries
WHERE confirmed >= 100 AND lag_7_confirmed >= 100
QUALIFY growth_rank <= 10
