-- How much of each location's series reaches the history and the snapshot.
WITH history AS (
    SELECT lu_id, date, date - lag(date, 7) OVER (PARTITION BY lu_id ORDER BY date) AS week_span FROM {daily_history}
),
available AS (SELECT country_region, province_state, count(*) AS days FROM {complete_cases} GROUP BY ALL),
audited AS (
    SELECT lu_id, iso3, country_region, province_state, coalesce(days, 0) AS series_days, count(date) AS history_rows,
           max(date) AS last_date, count(*) FILTER (week_span > 7) AS stretched_week_lags
    FROM {dimension} d LEFT JOIN available USING (country_region, province_state) LEFT JOIN history USING (lu_id)
    GROUP BY ALL
)
SELECT lu_id, country_region, province_state, series_days, history_rows, series_days - history_rows AS lost_days,
       last_date, (SELECT max(date) FROM history) - last_date AS days_behind, stretched_week_lags,
       CASE WHEN iso3 IS NULL THEN 'no_code' WHEN history_rows = 0 THEN 'no_history'
            WHEN last_date < (SELECT max(date) FROM history) THEN 'stale' ELSE 'current' END AS status
FROM audited
