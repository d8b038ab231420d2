-- Reported tests per code and day once revisions are applied.
SELECT iso_code, date, sum(total_tests) AS tested_reported FROM {merged_feed} GROUP BY ALL
