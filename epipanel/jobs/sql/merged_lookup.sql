-- The numbered lookup after all delivered lookup rows.
WITH stored AS {numbered_lookup},
delivered AS (
    SELECT * EXCLUDE (file_id, line_no) REPLACE (coalesce(province_state, '') AS province_state)
    FROM {delivered_lookup}
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored WHERE uid NOT IN (SELECT uid FROM delivered)
UNION ALL
SELECT s.lu_id, d.*, 'replaced' FROM delivered d JOIN stored s ON s.uid = d.uid
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY uid) - 1, *, 'inserted'
FROM delivered WHERE uid NOT IN (SELECT uid FROM stored)
