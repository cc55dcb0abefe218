"""Column expressions: the scalar rules of the cleaning load, all built-in Spark functions."""
