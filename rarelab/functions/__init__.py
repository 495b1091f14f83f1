"""Column expressions built only from native Spark functions, for both batch and streaming DataFrames."""
