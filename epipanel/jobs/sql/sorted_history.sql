-- The history's rows with their place in the ordered export.
SELECT row_number() OVER (ORDER BY country_region, province_state, date, lu_id) - 1 AS row_position,
       lu_id, country_region, province_state, date, confirmed, tested, active
FROM {daily_history}
