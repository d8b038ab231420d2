-- One refresh: how many checks fail, and the figures of the history that it would publish.
SELECT (SELECT count(*) FROM {input_checks} WHERE NOT passed) AS failed_checks,
       count(*) AS history_rows, max(date) AS last_date, sum(tested)::BIGINT AS tested_sum
FROM {daily_history}
