"""The archive index: a Parquet table that records the contents of each partition, used for partition pruning.

It has one *entry* per data partition, symbol and day, with the row count, ``seq`` range and a checksum.
Entries are filtered and joined in Spark. Only the paths to scan are collected to the driver, and when
those include every partition of a write's period, only the parent path is.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.committed import TableVersion

WRITE = "write_id"
PERIOD = "period"
KEY = "symbol_key"
# The period value of a partition that spans multiple days.
MIXED_KEY = "mixed"
# Partitioning a day separately costs one file per symbol, so it requires ``least_day_rows`` per this many symbols.
SYMBOLS_PER_DAY = 10
FOLDER = [WRITE, PERIOD, KEY]
SYMBOL_DAY_KEY = ["symbol", "day"]
INDEX_ENTRY_FIELDS = dict.fromkeys(FOLDER, "string") | {
    "symbol": "string",
    "day": "date",
    "rows": "bigint",
    "first_seq": "bigint",
    "last_seq": "bigint",
    "checksum": "bigint",
    # Whether compaction skips the partition, and how many partitions its write created for the period.
    "is_full": "boolean",
    "siblings": "int",
}


def symbol_key(symbol: Column) -> Column:
    """Return a symbol's partition value: standard tickers are unchanged and other symbols are hashed.

    A symbol may be empty, very long, or differ from another only by case, so it is not always a safe
    directory name. The original symbol is kept in the data files.
    """
    is_path_safe = symbol.rlike(r"\A[A-Z](?:[A-Z0-9.-]{0,22}[A-Z0-9])?\z")
    return F.when(is_path_safe, symbol).otherwise(
        F.concat(F.lit("x"), F.sha2(symbol, 224))
    )


def bucket_key(symbol: Column, num_buckets: int) -> Column:
    """Return the hash bucket that a symbol shares with others until compaction."""
    return F.concat(F.lit("bucket"), F.pmod(F.xxhash64(symbol), F.lit(num_buckets)))


def is_small_day(
    row_count: Column, symbol_count: Column, least_day_rows: int
) -> Column:
    """Return whether a day has too few rows to justify its own partition for each symbol."""
    return row_count < least_day_rows * F.greatest(
        symbol_count / SYMBOLS_PER_DAY, F.lit(1)
    )


def build_index_entries(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Aggregate rows with ``day`` and ``symbol_key`` into index entries. The checksum covers ``columns``."""
    return df.groupBy(KEY, *SYMBOL_DAY_KEY).agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.bit_xor(
            F.xxhash64(*(F.struct(F.isnull(name), name) for name in columns))
        ).alias("checksum"),
        F.lit(False).alias("is_full"),
    )


def merge_index_entries(entries_df: DataFrame) -> DataFrame:
    """Merge entries to match the compacted layout of one partition per symbol and ``target`` period."""
    return entries_df.groupBy(
        F.col("target").alias(PERIOD),
        symbol_key(F.col("symbol")).alias(KEY),
        *SYMBOL_DAY_KEY,
    ).agg(
        F.sum("rows").alias("rows"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.bit_xor("checksum").alias("checksum"),
        F.max("is_full").alias("is_full"),
    )


def with_write_id(entries_df: DataFrame, write_id: str) -> DataFrame:
    """Add the write ID and the partition count per period (``siblings``) to the entries of a single write."""
    key_rank = F.dense_rank().over(Window.partitionBy(PERIOD).orderBy(KEY))
    ranked_df = entries_df.withColumns({WRITE: F.lit(write_id), "siblings": key_rank})
    return ranked_df.withColumn(
        "siblings", F.max("siblings").over(Window.partitionBy(PERIOD))
    ).select(*INDEX_ENTRY_FIELDS)


def plan_compaction(
    entries_df: DataFrame, rows_per_file: int, least_day_rows: int, rewrite_all: bool
) -> DataFrame:
    """Add each entry's ``target`` period and its symbol's number of output ``files`` there (null if skipped).

    Full partitions are always skipped. Unless ``rewrite_all`` is set, so are unbucketed symbols whose partition
    count would not shrink. Data that fills at least half a file is permanently marked full. Separate days stay
    separate, except that a small day already partly in the mixed period moves there entirely.
    """
    is_small = is_small_day(F.sum("rows"), F.count_distinct("symbol"), least_day_rows)
    days_df = entries_df.groupBy("day").agg(
        is_small & F.max(F.col(PERIOD) == MIXED_KEY)
    )
    # Safe to collect: there is only one row per day.
    mixed_days = [day for day, is_mixed in days_df.collect() if is_mixed]
    target_period = F.when(F.col("day").isin(mixed_days), MIXED_KEY).otherwise(
        F.col(PERIOD)
    )

    window = Window.partitionBy("target", "symbol", "is_full")
    row_count = F.sum("rows").over(window)
    partition_count = F.size(F.collect_set(F.struct(*FOLDER)).over(window))
    is_bucketed = F.max(F.col(KEY) != symbol_key(F.col("symbol"))).over(window)
    target_file_count = F.ceil(row_count / rows_per_file)
    needs_rewrite = ~F.col("is_full") & (
        F.lit(rewrite_all) | is_bucketed | (target_file_count < partition_count)
    )
    plan_df = entries_df.withColumn("target", target_period).withColumns(
        {
            "files": F.when(needs_rewrite, target_file_count),
            "fills": 2 * row_count >= rows_per_file,
        }
    )
    return plan_df.withColumn("is_full", F.col("is_full") | F.col("fills")).drop(
        "fills"
    )


def get_covering_paths(entries_df: DataFrame) -> list[str]:
    """Return the fewest paths, relative to the archive root, that cover exactly these entries' partitions."""
    distinct_keys = F.collect_set(KEY)
    rows = (
        entries_df.groupBy(WRITE, PERIOD)
        .agg(F.when(F.size(distinct_keys) < F.max("siblings"), distinct_keys))
        .collect()
    )
    parents = (
        (f"{WRITE}={write_id}/{PERIOD}={period}", keys)
        for write_id, period, keys in rows
    )
    return [
        path
        for parent, keys in parents
        for path in ([f"{parent}/{KEY}={key}" for key in keys or ()] or [parent])
    ]


def get_index_partitions(
    version: TableVersion, days: Iterable[date] | None
) -> list[str]:
    """Return the index partitions that may contain entries for ``days``, or all of them if ``days`` is None."""
    return (
        list(version.folders)
        if days is None
        else version.folders_of([*map(str, days), MIXED_KEY])
    )
