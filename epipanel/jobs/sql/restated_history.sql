-- The daily history computed afresh on revised inputs.
SELECT * FROM {revised daily_history}
