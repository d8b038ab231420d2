-- The growth and positivity measures of the dashboard's three standing selections.
WITH history AS MATERIALIZED (
    SELECT h.*, country_region_map, country_group, population FROM {daily_history} h JOIN {dimension} USING (lu_id)
),
selected AS (
    SELECT 'map' AS selection, country_region_map AS member, * FROM history
    UNION ALL
    SELECT 'reported', '', * FROM history WHERE tested_is_extrapolated = 0
    UNION ALL
    SELECT 'large_now', country_group, * FROM history
    WHERE population >= 1000000 AND date = (SELECT max(date) FROM history)
),
sums AS (
    SELECT selection, member, date, count(*) AS locations,
           sum(COLUMNS('^(lag_[17]_)?(active|confirmed|deaths|recovered|tested)$'))
    FROM selected
    GROUP BY selection, member, date
),
ratios AS (
    SELECT *, coalesce(active / nullif(lag_7_active, 0), 1) AS week_active,
           coalesce(confirmed / nullif(lag_7_confirmed, 0), 1) AS week_confirmed,
           coalesce(deaths / nullif(lag_7_deaths, 0), 1) AS week_deaths,
           coalesce(recovered / nullif(lag_7_recovered, 0), 1) AS week_recovered
    FROM sums
)
SELECT selection, member, date, locations,
       coalesce(active / nullif(lag_1_active, 0), 1) - 1 AS growth_day_active,
       coalesce(confirmed / nullif(lag_1_confirmed, 0), 1) - 1 AS growth_day_confirmed,
       coalesce(deaths / nullif(lag_1_deaths, 0), 1) - 1 AS growth_day_deaths,
       coalesce(recovered / nullif(lag_1_recovered, 0), 1) - 1 AS growth_day_recovered,
       CASE WHEN week_active >= 0 THEN pow(week_active, 1 / 7) - 1 END AS growth_week_active,
       CASE WHEN week_confirmed >= 0 THEN pow(week_confirmed, 1 / 7) - 1 END AS growth_week_confirmed,
       CASE WHEN week_deaths >= 0 THEN pow(week_deaths, 1 / 7) - 1 END AS growth_week_deaths,
       CASE WHEN week_recovered >= 0 THEN pow(week_recovered, 1 / 7) - 1 END AS growth_week_recovered,
       confirmed / nullif(tested, 0) AS positivity_total,
       (confirmed - lag_1_confirmed) / nullif(tested - lag_1_tested, 0) AS positivity_day,
       (confirmed - lag_7_confirmed) / nullif(tested - lag_7_tested, 0) AS positivity_week
FROM ratios
