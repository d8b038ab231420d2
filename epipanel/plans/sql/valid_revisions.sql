-- The series revisions that name a cell, each once.
SELECT DISTINCT revision_id, issued_at, metric, country_region, coalesce(province_state, '') AS province_state,
       series_date AS date, cumulative
FROM series_revisions
WHERE metric IN ('confirmed', 'recovered', 'deaths') AND country_region IS NOT NULL AND series_date IS NOT NULL
