-- The 27-column daily history.
WITH joined AS (
    SELECT lu_id, country_region, province_state, date, confirmed, recovered, deaths,
           tested, tested_reported, tested_announced, tested_extrapolated, tested_is_extrapolated,
           lag(confirmed, 21, 0) OVER (PARTITION BY lu_id ORDER BY date) AS lag_21_confirmed
    FROM {complete_cases} c
    JOIN {dimension} d USING (country_region, province_state)
    JOIN {test_estimates} e USING (lu_id, date)
),
outcomes AS (
    SELECT *, greatest(least(lag_21_confirmed, confirmed) - recovered - deaths, 0) AS probably_recovered,
           confirmed - deaths - recovered - probably_recovered AS active
    FROM joined
)
SELECT *,
       lag(confirmed, 1, 0) OVER series AS lag_1_confirmed,
       lag(recovered, 1, 0) OVER series AS lag_1_recovered,
       lag(deaths, 1, 0) OVER series AS lag_1_deaths,
       lag(tested, 1, 0) OVER series AS lag_1_tested,
       lag(active, 1, 0) OVER series AS lag_1_active,
       lag(tested_is_extrapolated, 1, 0) OVER series AS lag_1_tested_is_extrapolated,
       lag(confirmed, 7, 0) OVER series AS lag_7_confirmed,
       lag(recovered, 7, 0) OVER series AS lag_7_recovered,
       lag(deaths, 7, 0) OVER series AS lag_7_deaths,
       lag(tested, 7, 0) OVER series AS lag_7_tested,
       lag(active, 7, 0) OVER series AS lag_7_active,
       lag(tested_is_extrapolated, 7, 0) OVER series AS lag_7_tested_is_extrapolated
FROM outcomes
WINDOW series AS (PARTITION BY lu_id ORDER BY date)
