-- What readers see after refreshes without revisions, with the first day's, and with all.
WITH first_day AS (SELECT make_timestamp(epoch_us(min(issued_at)))::DATE AS day FROM series_revisions),
early_series AS (
    SELECT * FROM series_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
),
early_feed AS (
    SELECT * FROM feed_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
),
runs AS (
    SELECT 1 AS run_no, * FROM {run_figures}
    UNION ALL
    SELECT 2, * FROM (
        WITH series_revisions AS (SELECT * FROM early_series), feed_revisions AS (SELECT * FROM early_feed)
        SELECT * FROM {revised run_figures}
    )
    UNION ALL
    SELECT 3, * FROM {revised run_figures}
)
SELECT r.run_no, r.failed_checks, r.failed_checks = 0 AS published, seen.run_no AS current_run,
       seen.history_rows AS current_rows, seen.last_date AS current_last_date, seen.tested_sum AS current_tested_sum
FROM runs r ASOF LEFT JOIN (SELECT * FROM runs WHERE failed_checks = 0) seen ON r.run_no >= seen.run_no
