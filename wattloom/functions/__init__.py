"""Column expressions built only from native Spark functions, so they run inside Spark's generated code."""
