"""Transformations that take and return DataFrames, independent of storage paths."""
