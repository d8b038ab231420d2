-- The lookup with its surrogate ids.
SELECT row_number() OVER (ORDER BY uid) - 1 AS lu_id, * REPLACE (coalesce(province_state, '') AS province_state)
FROM location_lookup
