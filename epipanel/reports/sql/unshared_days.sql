-- The location-days that not all three metrics have.
SELECT stage, country_region, province_state, date, bool_or(metric = 'confirmed') AS in_confirmed,
       bool_or(metric = 'recovered') AS in_recovered, bool_or(metric = 'deaths') AS in_deaths
FROM (SELECT 'detailed' AS stage, * FROM {detailed_cells} UNION ALL SELECT 'collapsed', * FROM {case_cells})
GROUP BY ALL
HAVING count(*) < 3
