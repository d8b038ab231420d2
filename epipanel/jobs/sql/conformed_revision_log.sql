-- The feed's revision log in the dashboard's types.
SELECT revision_id, make_timestamp(epoch_us(issued_at))::DATE AS issued_at,
       make_timestamp(epoch_us(received_at))::DATE AS received_at, iso_code, location_name, report_date,
       CASE WHEN NOT isnan(total_tests) THEN total_tests END AS total_tests,
       CASE withdrawn WHEN true THEN 'True' WHEN false THEN 'False' END AS withdrawn
FROM feed_revisions
