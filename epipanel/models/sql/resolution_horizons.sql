-- The delay from confirmation to outcome that fits each location best.
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY country_region, province_state ORDER BY date) AS place
    FROM {complete_cases}
),
losses AS (
    SELECT d.country_region, d.province_state, horizon,
           sum(abs(coalesce(earlier.confirmed, 0) - d.recovered - d.deaths))::BIGINT AS loss
    FROM (SELECT *, unnest(range(7, 36)) AS horizon FROM days) d
    LEFT JOIN days earlier ON earlier.country_region = d.country_region AND earlier.province_state = d.province_state
        AND earlier.place = d.place - horizon
    GROUP BY ALL
    HAVING max(d.recovered) > 0
)
SELECT country_region, province_state, first(horizon ORDER BY loss, abs(horizon - 21), horizon)::INT AS best_horizon,
       min(loss) AS best_loss, max(loss) FILTER (horizon = 21) AS loss_at_21
FROM losses
GROUP BY ALL
