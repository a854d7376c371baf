"""Register the library's path-based tables in the session catalog.

The tables are external, so dropping one does not delete its files. Writers re-register their tables on
startup, which also restores them in sessions that use an in-memory catalog.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlens.schemas import Fields, ddl
from marketlens.sources import files


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fields: Fields,
    partition_cols: Sequence[str],
    bucket_clause: str = "",
) -> None:
    """Register the partitioned Parquet table at ``path``. Raises ``ValueError`` if ``name`` is another table."""
    files.make_folder(spark, path)
    location = files.get_qualified_path(spark, path)
    if not is_registered(spark, name, location):
        spark.sql(
            f"""
            CREATE TABLE {name} ({ddl(fields)}) USING parquet
            PARTITIONED BY ({", ".join(partition_cols)}) {bucket_clause}
            LOCATION {quoted(location)} COMMENT {quoted(_format_table_comment(location))}"""
        )
    sync_partitions(spark, name)


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Sync a registered table's partition metadata with the file system."""
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def register_view(spark: SparkSession, name: str, path: str, query: str) -> None:
    """Create or atomically redefine a view over the table at ``path``. Raises ``ValueError`` on a name conflict."""
    location = files.get_qualified_path(spark, path)
    if is_registered(spark, name, location):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {name} COMMENT {quoted(_format_table_comment(location))} AS {query}"
        )


def is_registered(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether ``name`` is registered for ``location``. Raises ``ValueError`` if it is another table."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).description != _format_table_comment(location):
        raise ValueError(f"The name {name} is taken by a table other than {location}.")
    return True


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_table_comment(location: str) -> str:
    return f"Kept by marketlens at {location}"
