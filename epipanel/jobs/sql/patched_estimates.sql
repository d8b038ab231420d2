-- Announced test counts, overwritten by geometric estimates where a location has two reports.
WITH patched AS (
    SELECT e.lu_id, e.date, tested_announced, tested_geometric,
           tested_geometric IS NOT NULL AND sum(1 - tested_is_extrapolated) OVER (PARTITION BY e.lu_id) >= 2
               AS overwritten
    FROM {test_estimates} e
    JOIN {dimension} d ON d.lu_id = e.lu_id
    LEFT JOIN {geometric_tests} g ON g.iso_code = d.iso3 AND g.date = e.date
)
SELECT lu_id, date, CASE WHEN overwritten THEN tested_geometric ELSE tested_announced END AS tested_estimated,
       overwritten
FROM patched
