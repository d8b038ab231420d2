-- The snapshot computed afresh on revised inputs.
SELECT * FROM {revised snapshot}
