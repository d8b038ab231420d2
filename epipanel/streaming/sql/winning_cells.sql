-- The winning revision of each revised cell.
SELECT metric, country_region, province_state, date, coalesce(cumulative, 0) AS cumulative, revision_id,
       make_timestamp(epoch_us(issued_at)) AS issued_at,
       count(*) OVER (PARTITION BY metric, country_region, province_state, date) AS revisions
FROM {valid_revisions} v
QUALIFY row_number() OVER (
    PARTITION BY metric, country_region, province_state, date ORDER BY v.issued_at DESC, revision_id DESC
) = 1
