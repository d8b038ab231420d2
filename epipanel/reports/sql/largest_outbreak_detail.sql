-- The daily series of the location with the most current cases.
SELECT lu_id, country_region, province_state, date, row_number() OVER (ORDER BY date) - 1 AS series_position,
       confirmed, active, tested, tested_is_extrapolated, confirmed - lag_1_confirmed AS new_confirmed,
       deaths - lag_1_deaths AS new_deaths, tested - lag_1_tested AS new_tested
FROM {daily_history}
WHERE lu_id = (SELECT lu_id FROM {snapshot} ORDER BY confirmed DESC, lu_id LIMIT 1)
