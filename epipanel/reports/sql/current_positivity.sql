-- The positive-test rates on the latest date.
SELECT * EXCLUDE (date) FROM {positivity_by_date} QUALIFY date = max(date) OVER ()
