-- The modelled share of tests, and positivity from reported counts, per country group and date.
WITH flagged AS (
    SELECT h.*, d.country_group,
           tested_is_extrapolated = 0 AND lag_7_tested_is_extrapolated = 0 AND lag_7_tested > 0 AS solid
    FROM {daily_history} h JOIN {dimension} d ON d.lu_id = h.lu_id
)
SELECT country_group, date, count(*) AS locations, sum(tested_is_extrapolated)::BIGINT AS estimated_locations,
       sum(tested)::BIGINT AS tested, sum(tested_extrapolated)::BIGINT AS tested_extrapolated,
       sum(tested_extrapolated) / nullif(sum(tested), 0) AS extrapolated_share,
       count(*) FILTER (solid) AS solid_locations,
       sum(confirmed - lag_7_confirmed) FILTER (solid) / nullif(sum(tested - lag_7_tested) FILTER (solid), 0)
           AS solid_positivity_week
FROM flagged
GROUP BY ALL
