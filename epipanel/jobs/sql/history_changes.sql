-- The history rows that revisions add, remove or restate.
WITH old_rows AS (SELECT *, list_value(*COLUMNS(* EXCLUDE (lu_id, country_region, province_state, date))) AS figures
                  FROM {daily_history}),
new_rows AS (SELECT *, list_value(*COLUMNS(* EXCLUDE (lu_id, country_region, province_state, date))) AS figures
             FROM {restated_history})
SELECT lu_id, date,
       CASE WHEN o.figures IS NULL THEN 'added' WHEN n.figures IS NULL THEN 'removed' ELSE 'restated' END
           AS change_kind,
       nullif(len([pair FOR pair IN list_zip(o.figures, n.figures) IF pair[1] <> pair[2]]), 0)::INT AS changed_columns,
       o.confirmed AS old_confirmed, n.confirmed AS new_confirmed, o.tested AS old_tested, n.tested AS new_tested,
       o.active AS old_active, n.active AS new_active
FROM old_rows o FULL JOIN new_rows n USING (lu_id, date)
WHERE o.figures IS DISTINCT FROM n.figures
