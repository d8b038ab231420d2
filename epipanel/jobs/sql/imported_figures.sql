-- What lies at the fixed export paths after each of three daily refreshes: the latest sound run's outputs.
WITH first_day AS (SELECT make_timestamp(epoch_us(min(issued_at)))::DATE AS day FROM series_revisions),
early_series AS (
    SELECT * FROM series_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
),
early_feed AS (
    SELECT * FROM feed_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
),
runs AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM {run_manifest}
    UNION ALL
    SELECT 2, * FROM (
        WITH series_revisions AS (SELECT * FROM early_series), feed_revisions AS (SELECT * FROM early_feed)
        SELECT * FROM {revised run_manifest}
    )
    UNION ALL
    SELECT 3, * FROM {revised run_manifest}
)
SELECT r.run_no, r.output_name, seen.* EXCLUDE (run_no, output_name, run_stamp, published),
       strftime(strptime(seen.run_stamp, '%d/%m/%Y %H:%M:%S') + to_days(seen.run_no), '%d/%m/%Y %H:%M:%S') AS run_stamp
FROM runs r
ASOF LEFT JOIN (SELECT * FROM runs WHERE published) seen ON r.output_name = seen.output_name AND r.run_no >= seen.run_no
