"""Column expressions that stay inside Spark's code generation."""
