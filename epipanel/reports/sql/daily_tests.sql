-- Each code's tests on every calendar day.
WITH totals AS {feed_totals},
reports AS (SELECT * FROM totals WHERE is_report),
calendar AS (
    SELECT iso_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM totals GROUP BY iso_code
)
SELECT c.iso_code, c.date, t.date IS NULL AS inserted,
       CASE WHEN a.date = c.date THEN a.tested_reported
            ELSE a.tested_reported + (b.tested_reported - a.tested_reported) * (c.date - a.date) / (b.date - a.date)
       END AS tested_daily,
       c.date - a.date AS days_since_report
FROM calendar c
LEFT JOIN totals t ON t.iso_code = c.iso_code AND t.date = c.date
ASOF LEFT JOIN reports a ON a.iso_code = c.iso_code AND c.date >= a.date
ASOF LEFT JOIN reports b ON b.iso_code = c.iso_code AND c.date < b.date
