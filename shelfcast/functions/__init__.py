"""Column expressions written with Spark's built-in functions."""
