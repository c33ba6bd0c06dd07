"""Column expressions used by the reports; all built-in Spark functions."""
