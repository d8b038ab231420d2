-- Every cell of the three wide tables, as delivered.
WITH unpivoted AS (
    SELECT 'confirmed' AS metric, country_region, province_state, header, cumulative
    FROM wide_confirmed UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'recovered', country_region, province_state, header, cumulative
    FROM wide_recovered UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'deaths', country_region, province_state, header, cumulative
    FROM wide_deaths UNPIVOT INCLUDE NULLS (cumulative FOR header IN (COLUMNS('^d_')))
)
SELECT metric, country_region, coalesce(province_state, '') AS province_state,
       strptime(header, 'd_%m_%d_%y')::DATE AS date, cumulative
FROM unpivoted
