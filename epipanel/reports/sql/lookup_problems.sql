-- The reporting locations without exactly one lookup row.
WITH reporting AS (
    SELECT 'detailed' AS stage, country_region, province_state FROM {detailed_cells} WHERE metric = 'confirmed'
    UNION
    SELECT 'collapsed', country_region, province_state FROM {confirmed_cells}
)
SELECT stage, country_region, province_state, CASE count(uid) WHEN 0 THEN 'missing' ELSE 'duplicate' END AS problem,
       count(uid) AS lookup_rows, min(uid) AS first_uid
FROM reporting LEFT JOIN {numbered_lookup} l USING (country_region, province_state)
GROUP BY ALL
HAVING count(uid) <> 1
