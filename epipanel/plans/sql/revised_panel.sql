-- The province-level counts that a refresh starts from once revisions are applied.
SELECT * EXCLUDE (revision_id) FROM {merged_cells}
