"""Column expressions used across the jobs; each runs inside Spark's generated code."""
