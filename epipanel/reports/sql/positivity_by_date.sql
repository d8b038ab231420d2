-- The three positive-test rates per level, member and date.
SELECT level, member, date,
       sum(confirmed) / nullif(sum(tested), 0) AS positivity_total,
       (sum(confirmed) - sum(lag_1_confirmed)) / nullif(sum(tested) - sum(lag_1_tested), 0) AS positivity_day,
       (sum(confirmed) - sum(lag_7_confirmed)) / nullif(sum(tested) - sum(lag_7_tested), 0) AS positivity_week
FROM {history_by_level}
GROUP BY ALL
