"""Column expressions for hex strings, exact amounts, JSON and dates, using only Spark built-ins."""
