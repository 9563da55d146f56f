"""Column expressions used across the jobs; all run inside Spark's code generation."""
