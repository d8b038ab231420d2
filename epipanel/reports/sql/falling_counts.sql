-- The days on which a count fell, and when it was back.
WITH cells AS {case_cells},
falls AS (
    SELECT *, lag(cumulative) OVER (PARTITION BY metric, country_region, province_state ORDER BY date)
                  AS previous_cumulative
    FROM cells
    QUALIFY cumulative < previous_cumulative
)
SELECT f.*, f.previous_cumulative - f.cumulative AS fall, min(c.date) AS regained_on
FROM falls f
LEFT JOIN cells c ON c.metric = f.metric AND c.country_region = f.country_region AND c.province_state = f.province_state
    AND c.date > f.date AND c.cumulative >= f.previous_cumulative
GROUP BY ALL
