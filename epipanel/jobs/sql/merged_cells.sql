-- The province-level panel after all series revisions.
SELECT metric, country_region, province_state, date, coalesce(w.cumulative, p.cumulative) AS cumulative, revision_id
FROM {detailed_cells} p FULL JOIN {winning_cells} w USING (metric, country_region, province_state, date)
