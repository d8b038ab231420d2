-- Volume, unusable rows and delay of the feed per six hours of fetch time.
WITH delays AS (
    SELECT make_timestamp(epoch_us(fetched_at)) AS fetched,
           CASE WHEN iso_code IS NOT NULL AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
                THEN fetched::DATE - try_strptime(report_date, '%Y-%m-%d')::DATE END AS delay
    FROM testing_feed
)
SELECT time_bucket(INTERVAL 6 HOUR, fetched) AS window_start, count(*) AS feed_rows,
       count(*) - count(delay) AS unusable_rows, count(*) FILTER (delay > 1) AS late_rows, max(delay) AS max_delay_days
FROM delays
GROUP BY ALL
