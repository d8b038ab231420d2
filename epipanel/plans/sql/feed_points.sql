-- Each code's daily totals as points: x is the row position and y the total.
SELECT iso_code, date, row_number() OVER (PARTITION BY iso_code ORDER BY date) AS x, tested_reported AS y
FROM {feed_totals}
