-- Confirmed cases per location and date.
SELECT country_region, province_state, date, cumulative FROM {case_cells} WHERE metric = 'confirmed'
