-- Each country's bursts of revisions.
WITH pauses AS (
    SELECT *, epoch_us(issued_at) - lag(epoch_us(issued_at)) OVER (PARTITION BY country_region ORDER BY issued_at)
                  AS pause
    FROM {valid_revisions}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY country_region ORDER BY issued_at) AS burst
    FROM pauses
)
SELECT country_region, make_timestamp(epoch_us(min(issued_at))) AS session_start,
       make_timestamp(epoch_us(max(issued_at))) AS session_end, count(*) AS revisions,
       min(date) AS oldest_date, max(date) AS newest_date
FROM numbered
GROUP BY country_region, burst
