-- The history's rows for its latest date.
SELECT * FROM {daily_history} QUALIFY date = max(date) OVER ()
