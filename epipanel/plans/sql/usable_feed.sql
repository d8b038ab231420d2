-- The feed rows with a code and a real date.
SELECT *, try_strptime(report_date, '%Y-%m-%d')::DATE AS date
FROM testing_feed
WHERE iso_code IS NOT NULL AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
