-- The shape and checksums of each output of a refresh.
WITH history AS {daily_history},
outputs AS (
    SELECT 'history' AS output_name, count(*) AS row_count, 27::BIGINT AS column_count, max(date) AS last_date,
           sum(confirmed)::BIGINT AS confirmed_sum, sum(tested)::BIGINT AS tested_sum, sum(active)::BIGINT AS active_sum
    FROM history
    UNION ALL
    SELECT 'snapshot', count(*), 27, max(date), sum(confirmed)::BIGINT, sum(tested)::BIGINT, sum(active)::BIGINT
    FROM history WHERE date = (SELECT max(date) FROM history)
    UNION ALL
    SELECT 'dimension', count(*), 13, NULL, NULL, NULL, NULL FROM {dimension}
)
SELECT *,
       (SELECT strftime(make_timestamp(epoch_us(max(fetched_at))), '%d/%m/%Y %H:%M:%S') FROM testing_feed) AS run_stamp,
       (SELECT bool_and(passed) FROM {input_checks}) AS published
FROM outputs
