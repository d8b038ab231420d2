-- The province-level counts that a refresh starts from.
SELECT * FROM {detailed_cells}
