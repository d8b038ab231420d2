-- Countries by days since their hundredth case, beside their peers.
WITH countries AS (
    SELECT country_region, date, sum(cumulative)::BIGINT AS confirmed FROM {confirmed_cells} GROUP BY ALL
),
aligned AS (
    SELECT country_region,
           (date - min(date) FILTER (confirmed >= 100) OVER (PARTITION BY country_region))::INT AS outbreak_day,
           date, confirmed
    FROM countries
    QUALIFY outbreak_day >= 0
)
SELECT *, count(*) OVER stage AS peers, median(confirmed) OVER stage AS peer_median,
       confirmed / nullif(median(confirmed) OVER stage, 0) AS ratio_to_median
FROM aligned
WINDOW stage AS (PARTITION BY outbreak_day)
