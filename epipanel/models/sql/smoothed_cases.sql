-- Daily new cases and their damped recursive average.
WITH RECURSIVE increases AS (
    SELECT country_region, province_state, date, greatest(cumulative - lag(cumulative) OVER series, 0) AS new_cases,
           row_number() OVER series AS place
    FROM {confirmed_cells}
    WINDOW series AS (PARTITION BY country_region, province_state ORDER BY date)
),
levels AS (
    SELECT *, new_cases::DOUBLE AS smoothed FROM increases WHERE place = 2
    UNION ALL
    SELECT i.*, 0.75 * l.smoothed + 0.25 * least(i.new_cases, 3 * l.smoothed + 10)
    FROM levels l JOIN increases i
        ON i.country_region = l.country_region AND i.province_state = l.province_state AND i.place = l.place + 1
)
SELECT * EXCLUDE (place) FROM levels
