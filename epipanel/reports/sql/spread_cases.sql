-- Daily new cases, with each spike that ends a stall at the count's peak shared among the stalled days.
WITH increases AS (
    SELECT country_region, province_state, date, cumulative - lag(cumulative) OVER series AS new_cases,
           lag(cumulative) OVER series AS previous,
           max(cumulative) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM {confirmed_cells}
    WINDOW series AS (PARTITION BY country_region, province_state ORDER BY date)
    QUALIFY new_cases IS NOT NULL
),
moves AS (
    SELECT i.*, s.baseline IS NOT NULL AND previous > 0 AND previous = peak AS is_dump
    FROM increases i LEFT JOIN {backlog_spikes} s USING (country_region, province_state, date)
    WHERE i.new_cases <> 0
)
SELECT d.country_region, d.province_state, d.date, d.new_cases,
       CASE WHEN next.is_dump
            THEN next.new_cases / count(*) OVER (PARTITION BY d.country_region, d.province_state, next.date)
            ELSE d.new_cases END AS spread_cases
FROM increases d
ASOF LEFT JOIN moves next
    ON next.country_region = d.country_region AND next.province_state = d.province_state AND d.date <= next.date
