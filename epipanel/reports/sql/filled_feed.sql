-- The feed per reporter and day with every column carried forward.
WITH days AS (
    SELECT iso_code, location_name, date, max(total_tests) FILTER (isfinite(total_tests)) AS total_tests,
           max(total_cases) FILTER (isfinite(total_cases)) AS total_cases,
           max(hospital_patients) FILTER (isfinite(hospital_patients)) AS hospital_patients,
           max(tests_units) AS tests_units, max(source_note) AS source_note
    FROM {usable_feed}
    GROUP BY ALL
)
SELECT iso_code, location_name, date,
       arg_max(COLUMNS(* EXCLUDE (iso_code, location_name, date)), date)
           OVER (PARTITION BY iso_code, location_name ORDER BY date)
FROM days
