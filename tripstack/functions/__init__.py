"""Column expressions built from Spark's built-in functions (they stay in generated code)."""
