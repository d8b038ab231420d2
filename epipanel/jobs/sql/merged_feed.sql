-- The feed per reporter and day after all its revisions.
WITH entries AS (
    SELECT iso_code, location_name, date, coalesce(sum(total_tests) FILTER (isfinite(total_tests)), 0) AS total_tests,
           NULL::BIGINT AS revision_id, NULL::TIMESTAMPTZ AS issued_at, false AS withdrawn
    FROM {usable_feed}
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT iso_code, location_name, try_strptime(report_date, '%Y-%m-%d')::DATE,
           CASE WHEN isfinite(total_tests) THEN total_tests ELSE 0 END, revision_id, issued_at, withdrawn
    FROM feed_revisions
    WHERE iso_code IS NOT NULL AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
)
SELECT iso_code, location_name, date, total_tests, revision_id
FROM entries
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY iso_code, location_name, date ORDER BY issued_at DESC NULLS LAST, revision_id DESC
) = 1
