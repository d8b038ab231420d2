-- How often and how far published counts were restated, by metric and age.
WITH log AS (SELECT *, make_timestamp(epoch_us(issued_at))::DATE AS issued_on FROM {valid_revisions}),
log_days AS (SELECT unnest(generate_series(min(issued_on), max(issued_on), INTERVAL 1 DAY))::DATE AS day FROM log),
watched AS (SELECT DISTINCT p.*, floor((day - date) / 7)::BIGINT AS age_weeks FROM {detailed_cells} p, log_days),
restated AS (
    SELECT metric, country_region, province_state, date, floor((issued_on - date) / 7)::BIGINT AS age_weeks,
           count(*) AS times, last(coalesce(cumulative, 0) ORDER BY issued_at, revision_id) AS revised
    FROM log
    GROUP BY ALL
)
SELECT metric, age_weeks, count(*) AS published_cells, coalesce(sum(times), 0)::BIGINT AS revisions,
       count(times) AS revised_cells,
       count(*) FILTER (revised > cumulative) AS raised_cells, count(*) FILTER (revised < cumulative) AS lowered_cells,
       count(times) / count(*) AS revised_share,
       coalesce(sum(abs(revised - cumulative)), 0) / nullif(sum(abs(cumulative)), 0) AS moved_share
FROM watched LEFT JOIN restated USING (metric, country_region, province_state, date, age_weeks)
GROUP BY ALL
