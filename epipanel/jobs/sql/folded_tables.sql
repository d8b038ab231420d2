-- Every cell of the wide tables and every feed row, once all revisions are written into them.
WITH cells AS {merged_cells},
winners AS (
    SELECT * FROM feed_revisions
    WHERE iso_code IS NOT NULL AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
    QUALIFY row_number() OVER (
        PARTITION BY iso_code, location_name, report_date ORDER BY issued_at DESC, revision_id DESC
    ) = 1
),
feed AS (
    SELECT iso_code, location_name, report_date, total_tests, fetched_at
    FROM testing_feed f
    WHERE NOT EXISTS (
        SELECT 1 FROM winners w
        WHERE w.iso_code = f.iso_code AND w.report_date = f.report_date
          AND w.location_name IS NOT DISTINCT FROM f.location_name
    )
    UNION ALL
    SELECT iso_code, location_name, report_date, total_tests, received_at FROM winners WHERE NOT withdrawn
)
SELECT 'wide_' || metric AS table_name, country_region, province_state, date, cumulative
FROM (SELECT DISTINCT metric, country_region, province_state FROM cells)
JOIN (SELECT DISTINCT metric, date FROM cells WHERE year(date) BETWEEN 1969 AND 2068) USING (metric)
LEFT JOIN cells USING (metric, country_region, province_state, date)
UNION ALL BY NAME
SELECT 'testing_feed' AS table_name, * REPLACE (CASE WHEN NOT isnan(total_tests) THEN total_tests END AS total_tests)
FROM feed
