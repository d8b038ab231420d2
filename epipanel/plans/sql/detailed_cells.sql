-- One count per metric, province and date.
SELECT metric, country_region, province_state, date, coalesce(sum(cumulative), 0)::BIGINT AS cumulative
FROM {raw_cells}
WHERE country_region IS NOT NULL
GROUP BY ALL
