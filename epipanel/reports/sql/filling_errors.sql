-- The errors of three ways to estimate each report from its neighbours.
WITH trials AS (
    SELECT y, lag(y) OVER code AS y1, lead(y) OVER code AS y2, lead(x) OVER code - lag(x) OVER code AS span,
           x - lag(x) OVER code AS step
    FROM {feed_points}
    WHERE y > 0
    WINDOW code AS (PARTITION BY iso_code ORDER BY x)
    QUALIFY span IS NOT NULL
),
errors AS (
    SELECT unnest(['carry', 'linear', 'geometric']) AS method,
           CASE WHEN span = 2 THEN 'short' WHEN span <= 7 THEN 'medium' ELSE 'long' END AS span_class,
           abs(unnest([y1, y1 + (y2 - y1) * (step / span), y1 * pow(y2 / y1, step / span)]) - y) / y AS miss
    FROM trials
)
SELECT method, span_class, count(*) AS trials, avg(miss) AS mean_error, max(miss) AS max_error FROM errors GROUP BY ALL
