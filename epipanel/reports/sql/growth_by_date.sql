-- The eight growth measures per level, member and date.
WITH ratios AS (
    SELECT level, member, date,
           coalesce(sum(active) / nullif(sum(lag_1_active), 0), 1) AS day_active,
           coalesce(sum(confirmed) / nullif(sum(lag_1_confirmed), 0), 1) AS day_confirmed,
           coalesce(sum(deaths) / nullif(sum(lag_1_deaths), 0), 1) AS day_deaths,
           coalesce(sum(recovered) / nullif(sum(lag_1_recovered), 0), 1) AS day_recovered,
           coalesce(sum(active) / nullif(sum(lag_7_active), 0), 1) AS week_active,
           coalesce(sum(confirmed) / nullif(sum(lag_7_confirmed), 0), 1) AS week_confirmed,
           coalesce(sum(deaths) / nullif(sum(lag_7_deaths), 0), 1) AS week_deaths,
           coalesce(sum(recovered) / nullif(sum(lag_7_recovered), 0), 1) AS week_recovered
    FROM {history_by_level}
    GROUP BY ALL
)
SELECT level, member, date,
       day_active - 1 AS growth_day_active, day_confirmed - 1 AS growth_day_confirmed,
       day_deaths - 1 AS growth_day_deaths, day_recovered - 1 AS growth_day_recovered,
       CASE WHEN week_active >= 0 THEN pow(week_active, 1 / 7) - 1 END AS growth_week_active,
       CASE WHEN week_confirmed >= 0 THEN pow(week_confirmed, 1 / 7) - 1 END AS growth_week_confirmed,
       CASE WHEN week_deaths >= 0 THEN pow(week_deaths, 1 / 7) - 1 END AS growth_week_deaths,
       CASE WHEN week_recovered >= 0 THEN pow(week_recovered, 1 / 7) - 1 END AS growth_week_recovered
FROM ratios
