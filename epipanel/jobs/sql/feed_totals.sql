-- Reported tests per code and day.
SELECT *, tested_reported <> 0 AS is_report
FROM (
    SELECT iso_code, date, coalesce(sum(total_tests) FILTER (isfinite(total_tests)), 0) AS tested_reported,
           count(*) AS feed_rows
    FROM {usable_feed}
    GROUP BY ALL
)
