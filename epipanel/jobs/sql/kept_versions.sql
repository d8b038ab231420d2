-- The history's second and third version, summed per location.
SELECT version_no, lu_id, count(*) AS history_rows, max(date) AS last_date, sum(confirmed)::BIGINT AS confirmed_sum,
       sum(tested)::BIGINT AS tested_sum, sum(active)::BIGINT AS active_sum
FROM (SELECT 2 AS version_no, * FROM {first_day_history} UNION ALL SELECT 3, * FROM {restated_history})
GROUP BY ALL
