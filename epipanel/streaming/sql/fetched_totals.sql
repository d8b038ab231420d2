-- Reported tests per code and day, with the last fetch time.
SELECT iso_code, date, coalesce(sum(total_tests) FILTER (isfinite(total_tests)), 0) AS tested_reported,
       count(*) AS feed_rows, make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at
FROM {usable_feed}
GROUP BY ALL
