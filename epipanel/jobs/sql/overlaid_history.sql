-- The history with deliveries laid over the inputs. Delivered sums are stated as revisions, ordered by their file.
WITH delivered_series AS (
    SELECT row_number() OVER (ORDER BY file_id) AS revision_id, TIMESTAMPTZ '2000-01-01' AS issued_at, *
    FROM (
        SELECT file_id, metric, country_region, coalesce(province_state, '') AS province_state, date AS series_date,
               coalesce(sum(cumulative), 0)::BIGINT AS cumulative
        FROM {delivered_cells}
        WHERE date >= (SELECT min(date) FROM {raw_cells})
        GROUP BY ALL
    )
),
delivered_reports AS (
    SELECT file_id AS revision_id, TIMESTAMPTZ '2000-01-01' AS issued_at, iso_code, location_name,
           strftime(date, '%Y-%m-%d') AS report_date, sum(total_tests) AS total_tests, false AS withdrawn
    FROM {delivered_feed}
    WHERE total_tests IS NOT NULL
    GROUP BY file_id, iso_code, location_name, date
),
overlaid_lookup AS (SELECT * EXCLUDE (lu_id, outcome) REPLACE (lu_id AS uid) FROM {merged_lookup}),
assigned AS {group_assignments},
overlaid_groups AS (
    SELECT iso2, country_group FROM assigned
    UNION ALL
    SELECT * FROM country_groups g WHERE NOT EXISTS (SELECT 1 FROM assigned a WHERE a.iso2 IS NOT DISTINCT FROM g.iso2)
)
SELECT * FROM (
    WITH series_revisions AS MATERIALIZED (SELECT * FROM delivered_series),
         feed_revisions AS MATERIALIZED (SELECT * FROM delivered_reports),
         location_lookup AS MATERIALIZED (SELECT * FROM overlaid_lookup),
         country_groups AS MATERIALIZED (SELECT * FROM overlaid_groups)
    SELECT h.*, d.country_group, (SELECT bool_and(passed) FROM {revised input_checks}) AS published
    FROM {revised daily_history} h JOIN {revised dimension} d USING (lu_id)
)
