-- How often each location's tests are reported.
WITH runs AS (
    SELECT *, count(*) FILTER (NOT is_report) OVER (PARTITION BY iso_code, run) AS gap_rows
    FROM (SELECT *, sum(is_report::INT) OVER (PARTITION BY iso_code ORDER BY date) AS run FROM {feed_totals})
)
SELECT lu_id, iso3, count(date) AS feed_days, count(*) FILTER (is_report) AS reports,
       min(date) FILTER (is_report) AS first_report, max(date) FILTER (is_report) AS last_report,
       coalesce(max(gap_rows), 0) AS longest_gap_rows,
       CASE reports WHEN 0 THEN 'none' WHEN 1 THEN 'carry' ELSE 'linear' END AS estimation_rule
FROM {dimension} LEFT JOIN runs ON iso_code = iso3
GROUP BY lu_id, iso3
