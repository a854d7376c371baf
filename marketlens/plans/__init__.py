"""Predefined queries. Each takes a SparkSession and a capture directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. Each module has a ``<module>_sql`` counterpart with a simpler reference implementation
in DuckDB SQL; the tests compare the two.
"""
