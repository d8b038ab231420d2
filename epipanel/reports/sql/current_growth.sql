-- The growth measures on the latest date.
SELECT * EXCLUDE (date) FROM {growth_by_date} QUALIFY date = max(date) OVER ()
