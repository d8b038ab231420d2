-- Each province's relative change in confirmed cases, with empty cells bridged.
WITH bridged AS (
    SELECT country_region, province_state, date,
           arg_max(sum(cumulative)::BIGINT, date) OVER (PARTITION BY country_region, province_state ORDER BY date)
               AS filled
    FROM {raw_cells}
    WHERE metric = 'confirmed' AND country_region IS NOT NULL
    GROUP BY country_region, province_state, date
)
SELECT *, filled / nullif(lag(filled) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) - 1
              AS relative_change
FROM bridged
