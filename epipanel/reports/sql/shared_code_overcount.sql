-- World test totals with shared series counted per location and counted once.
WITH copies AS (
    SELECT date, confirmed, tested, row_number() OVER (PARTITION BY iso3, date) AS copy
    FROM {daily_history} h JOIN {dimension} d USING (lu_id)
)
SELECT date, sum(confirmed)::BIGINT AS confirmed, sum(tested)::BIGINT AS tested_summed,
       (sum(tested) FILTER (copy = 1))::BIGINT AS tested_once,
       coalesce(sum(tested) FILTER (copy > 1), 0)::BIGINT AS overcount, count(*) FILTER (copy = 2) AS shared_codes,
       sum(confirmed) / nullif(sum(tested), 0) AS positivity_summed,
       sum(confirmed) / nullif(sum(tested) FILTER (copy = 1), 0) AS positivity_once
FROM copies
GROUP BY date
