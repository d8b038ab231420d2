-- One count per metric, location and date, with the listed countries collapsed.
SELECT metric, country_region,
       CASE WHEN country_region IN (SELECT country_region FROM collapse_list) THEN '' ELSE province_state END
           AS province_state,
       date, sum(cumulative)::BIGINT AS cumulative
FROM {panel}
GROUP BY 1, 2, 3, 4
