"""Column expressions for batch and streaming DataFrames, independent of session time zone and ANSI mode."""
