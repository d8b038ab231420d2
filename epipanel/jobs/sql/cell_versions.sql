-- Every value that each revised cell has had, with its validity span.
WITH revisions AS {valid_revisions},
entries AS (
    SELECT metric, country_region, province_state, date, NULL::TIMESTAMP AS valid_from, cumulative
    FROM {detailed_cells} p SEMI JOIN revisions USING (metric, country_region, province_state, date)
    UNION ALL
    SELECT metric, country_region, province_state, date, make_timestamp(epoch_us(issued_at)),
           arg_max(coalesce(cumulative, 0), revision_id)
    FROM revisions
    GROUP BY ALL
),
changes AS (
    SELECT * FROM entries
    QUALIFY cumulative IS DISTINCT FROM lag(cumulative) OVER (
        PARTITION BY metric, country_region, province_state, date ORDER BY valid_from NULLS FIRST
    )
)
SELECT metric, country_region, province_state, date, (row_number() OVER cell)::INT AS version_no, cumulative,
       valid_from, lead(valid_from) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY metric, country_region, province_state, date ORDER BY valid_from NULLS FIRST)
