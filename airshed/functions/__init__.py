"""Column expressions: every one is a built-in Spark expression, no UDF."""
