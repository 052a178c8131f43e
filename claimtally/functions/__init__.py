"""Column expressions for dates, money and JSON text, using only built-in Spark functions."""
