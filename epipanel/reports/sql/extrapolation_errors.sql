-- The errors of two ways to foresee each report from the two before it.
WITH trials AS (
    SELECT y, lag(y) OVER code AS previous, x - lag(x) OVER code AS ahead,
           (lag(y) OVER code - lag(y, 2) OVER code) / (lag(x) OVER code - lag(x, 2) OVER code) AS slope
    FROM {feed_points}
    WHERE y > 0
    WINDOW code AS (PARTITION BY iso_code ORDER BY x)
    QUALIFY slope IS NOT NULL
),
errors AS (
    SELECT unnest(['carry', 'linear']) AS method,
           CASE WHEN ahead = 1 THEN 'next_row' WHEN ahead <= 7 THEN 'week' ELSE 'longer' END AS horizon,
           (unnest([previous, greatest(previous + slope * ahead, 0)]) - y) / y AS miss
    FROM trials
)
SELECT method, horizon, count(*) AS trials, avg(abs(miss)) AS mean_error, avg(miss) AS mean_bias
FROM errors
GROUP BY ALL
