"""DataFrame helpers for intermediate tables, skewed joins and aggregations, and bounded sampling."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_lookup
from marketlens.session import new_run_folder, with_defaults
from marketlens.sources.files import remove_folder

_SALT = "_salt"
# Bitmap size in 64-bit words, which caps the number of rows ``with_bitmap_membership`` broadcasts.
BITMAP_WORDS = 2**20
# Maximum number of keys that ``join_frequencies`` broadcasts.
HOT_KEYS = 2**16
# Without this, shuffle files stay on executor disks until the JVM happens to run garbage collection.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Store = Callable[[DataFrame, str], DataFrame]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has accurate size
    statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    return _materialize_to_parquet(rows, new_run_folder(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits.

    Inside the context, a table's shuffle files are cleaned up as soon as it is written.
    """
    folder = new_run_folder(spark, label)
    try:
        with with_defaults(spark, _SHUFFLE_CLEANUP):
            yield lambda rows, name: _materialize_to_parquet(rows, f"{folder}/{name}")
    finally:
        remove_folder(spark, folder)


@contextmanager
def successive_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` whose tables are each deleted once the next is written, or on exit."""
    folder = new_run_folder(spark, label)
    versions = count()

    def materialize(rows: DataFrame) -> DataFrame:
        version = next(versions)
        materialized_df = _materialize_to_parquet(rows, f"{folder}/{version}")
        if version:
            remove_folder(spark, f"{folder}/{version - 1}")
        return materialized_df

    try:
        yield materialize
    finally:
        remove_folder(spark, folder)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def with_group_totals(
    rows: DataFrame,
    keys: list[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column | str],
) -> DataFrame:
    """Add aggregates over rows sharing non-null ``keys``, without shuffling a whole group to one task.

    Each aggregate is (function, value), where the function is ``F.sum``, ``F.min`` or ``F.max``. Values are
    combined map-side, then replicated to each ``spread_by`` salt present in the group. Scans ``rows`` twice.
    """
    salted_df = _with_salt(rows, spread_by)
    agg_exprs = (
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    )
    totals_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(_SALT).alias(_SALT)
    )
    return salted_df.join(
        totals_df.withColumn(_SALT, F.explode(_SALT)), [*keys, _SALT]
    ).drop(_SALT)


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting the join key to handle skew.

    Each lookup row is replicated only to the salts that occur with its key. Scans ``rows`` twice.
    """
    salted_df = _with_salt(rows, spread_by)
    salted_lookup_df = salted_df.select(key, _SALT).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, _SALT], how).drop(_SALT)


def join_frequencies(
    rows: DataFrame, frequency_df: DataFrame, key: str, max_hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Inner join ``rows`` to a materialized table holding the ``frequency`` of some of its keys.

    Hot keys exceed ``1 / max_hot_keys`` of the total frequency, so there are fewer than ``max_hot_keys``.
    They are broadcast to avoid shuffling their rows, so no shuffled key exceeds that share. Scans ``rows`` twice.
    """
    total = frequency_df.agg(F.sum("frequency")).first()[0] or 0
    is_hot = F.col("frequency") > total // max_hot_keys
    hot_df = F.broadcast(frequency_df.filter(is_hot))
    return rows.join(hot_df, key).unionByName(
        rows.join(hot_df, key, "anti").join(frequency_df.filter(~is_hot), key)
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def with_bitmap_membership(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``maybe_listed`` flag for rows whose ``doc_id`` may be in ``ids``, with no false negatives.

    The IDs are hashed into a fixed-size bitmap, which is broadcast. This rules out non-matching wide
    rows without a shuffle, so an exact join only needs to shuffle the rest. The false positive rate
    grows with the number of IDs.
    """
    word = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_WORDS)).alias("_word")
    bit = F.pmod(F.hash("doc_id"), F.lit(64))
    bitmap_df = ids.groupBy(word).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
            "_bits"
        )
    )
    joined_df = rows.select("*", word).join(F.broadcast(bitmap_df), "_word", "left")
    return joined_df.select(
        *rows.columns, F.getbit("_bits", bit).eqNullSafe(1).alias("maybe_listed")
    )


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows per non-null ``label``, using a hash of ``doc_id``.

    Rows are downsampled first, so only about ``size`` per class are shuffled.
    """
    labelled_df = rows.filter(F.col(label).isNotNull())
    fractions_df = labelled_df.groupBy(label).agg(
        (1.25 * size / F.count("*")).alias("_share")
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    sampled_df = join_lookup(
        labelled_df, fractions_df, [label], spread_by=["doc_id"]
    ).filter(sample_key < F.col("_share"))
    distinct_df = sampled_df.select(*rows.columns).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(label).orderBy(sample_key, *rows.columns)
    )
    return (
        distinct_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .drop("_place")
    )
