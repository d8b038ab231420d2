-- The revisions that name an unknown location, blank a published cell or move it far.
WITH cells AS {detailed_cells},
compared AS (
    SELECT revision_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM cells k
                                 WHERE k.country_region = r.country_region AND k.province_state = r.province_state)
                    THEN 'unknown_location'
                WHEN r.cumulative IS NULL AND c.cumulative IS NOT NULL THEN 'blanked'
                WHEN abs(r.cumulative - c.cumulative) >= 10
                     AND abs(r.cumulative - c.cumulative) * 10 > abs(c.cumulative)
                    THEN 'large_change'
           END AS alert,
           metric, country_region, province_state, date, c.cumulative AS published, r.cumulative AS revised
    FROM {valid_revisions} r LEFT JOIN cells c USING (metric, country_region, province_state, date)
)
SELECT * FROM compared WHERE alert IS NOT NULL
