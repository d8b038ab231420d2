"""Column expressions: dates, numbers, delimited text and the dashboard's measures."""
