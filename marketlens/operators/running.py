"""Skew-tolerant running aggregates in arrival order.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and an unpartitioned window does so
with the whole table. This module splits the order column into blocks instead:

1. Aggregate each (key, block) to one summary row, mostly map-side.
2. Compute running aggregates over each key's summaries.
3. Prepend a seed row to each block with the aggregate of all earlier blocks, then apply a regular
   window within the block.

Sequence numbers may be dense, sparse or clustered, so they are split at quantiles: blocks have
roughly equal row counts, and a key has at most one summary per block. Line numbers and timestamps
have a known density, so they are split by their high bits without an extra scan. No join or
broadcast is needed, and block assignment is deterministic across task retries. A stream resumes by
passing the previous batch's final state as the first row of each key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.operators.columns import union_all
from marketlens.session import cached

# Blocks are hash-partitioned, so using several per partition balances the load across tasks.
BLOCKS_PER_PARTITION = 4
# Block widths in bits, innermost first. The outermost window covers the remaining bits, with one
# row per key for every 65,536 lines or every four and a half minutes.
LINE_NUMBER_BLOCK_BITS = (16,)
MICROSECOND_BLOCK_BITS = (28,)

_ORDER_COL = "_order"
_BLOCK_COL = "_block"
_POSITION_COL = "_place"
_SEED_COL = "_seed"
_AGG_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}

# Adds a block number that is non-decreasing in the order column.
BlockPartitioner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that ignores nulls. ``before`` excludes the current row."""

    fold: str
    value: Column
    before: bool = False


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count matching rows up to and including the current row. ``condition`` must never evaluate to null."""
    return RunningAggregate(
        "sum", (F.lit(True) if condition is None else condition).cast("bigint")
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum up to and including the current row."""
    return RunningAggregate("sum", value)


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum up to and including the current row."""
    return RunningAggregate("min", value)


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum up to and including the current row."""
    return RunningAggregate("max", value)


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows."""
    return RunningAggregate("max", value, before=True)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value among preceding rows."""
    return RunningAggregate("last", value, before=True)


@dataclass(frozen=True)
class RunningAggregator:
    """Compute named running aggregates, grouped on ``by`` and sorted on ``order``.

    ``order`` must be numeric, non-null and unique per key. Null keys form their own group.

    The input is scanned for both the block summaries and the output rows. Without ``block_bits``,
    the order column is also scanned eagerly to compute quantiles. Persist or materialize the input
    if it is expensive to compute.
    """

    by: Sequence[str]
    order: str
    figures: dict[str, RunningAggregate]
    block_bits: Sequence[int] | None = None

    def attach(self, df: DataFrame, carried: DataFrame | None = None) -> DataFrame:
        """Add one column per running aggregate to ``df``.

        ``carried`` holds the initial state, with at most one row per key, in the format returned
        by ``closing``.
        """
        return self._accumulate(
            self._terms(df), self._before(), self._cutters(), carried
        ).drop(_ORDER_COL)

    def closing(self, df: DataFrame, carried: DataFrame | None = None) -> DataFrame:
        """Return the final state: one row per key, aggregated over ``carried`` and all of ``df``."""
        return self._folded(self._terms(df), carried)

    @contextmanager
    def advance(
        self, df: DataFrame, carried: DataFrame | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the results of ``attach`` and ``closing`` for use inside the ``with`` block.

        Both reuse the same cached block summaries, which saves one scan per micro-batch.
        """
        partitioner, *outer_partitioners = self._cutters()
        terms = partitioner(self._terms(df))
        with cached(self._blocks(terms)) as summaries_df:
            result_df = self._within_blocks(
                terms, summaries_df, self._before(), outer_partitioners, carried
            )
            yield result_df.drop(_ORDER_COL), self._folded(summaries_df, carried)

    def _before(self) -> set[str]:
        return {name for name, agg in self.figures.items() if agg.before}

    def _cutters(self) -> list[BlockPartitioner]:
        return (
            [_partition_by_high_bits(bits) for bits in self.block_bits]
            if self.block_bits
            else [_partition_by_quantiles]
        )

    def _blocks(self, terms: DataFrame) -> DataFrame:
        """Aggregate ``terms`` per key and block, using the block number as the new order column."""
        return (
            terms.groupBy(*self.by, _BLOCK_COL)
            .agg(*self._summaries())
            .withColumnRenamed(_BLOCK_COL, _ORDER_COL)
        )

    def _folded(self, terms: DataFrame, carried: DataFrame | None) -> DataFrame:
        terms = terms.select(*self.by, _ORDER_COL, *self.figures)
        if carried is not None:
            terms = union_all([terms, carried.withColumn(_ORDER_COL, F.lit(-(2**63)))])
        return terms.groupBy(*self.by).agg(*self._summaries())

    def _terms(self, df: DataFrame) -> DataFrame:
        values = {name: agg.value for name, agg in self.figures.items()}
        return df.withColumns({_ORDER_COL: F.col(self.order)} | values)

    def _summaries(self) -> list[Column]:
        def build_agg_expr(name: str, agg_type: str) -> Column:
            if agg_type == "last":
                return F.max_by(
                    name, F.when(F.col(name).isNotNull(), F.col(_ORDER_COL))
                )
            return _AGG_FUNCTIONS[agg_type](name)

        return [
            build_agg_expr(name, agg.fold).alias(name)
            for name, agg in self.figures.items()
        ]

    def _accumulate(
        self,
        terms: DataFrame,
        exclusive_cols: set[str],
        partitioners: Sequence[BlockPartitioner],
        carried: DataFrame | None,
    ) -> DataFrame:
        if not partitioners:
            return self._scan(terms, self.by, exclusive_cols, carried)
        terms = partitioners[0](terms)
        return self._within_blocks(
            terms, self._blocks(terms), exclusive_cols, partitioners[1:], carried
        )

    def _within_blocks(
        self,
        terms: DataFrame,
        summaries_df: DataFrame,
        exclusive_cols: set[str],
        outer_partitioners: Sequence[BlockPartitioner],
        carried: DataFrame | None,
    ) -> DataFrame:
        seeds_df = self._accumulate(
            summaries_df, set(self.figures), outer_partitioners, carried
        ).withColumnRenamed(_ORDER_COL, _BLOCK_COL)
        return self._scan(terms, [*self.by, _BLOCK_COL], exclusive_cols, seeds_df)

    def _scan(
        self,
        terms: DataFrame,
        keys: Sequence[str],
        exclusive_cols: set[str],
        seeds_df: DataFrame | None,
    ) -> DataFrame:
        terms = terms.withColumn(_SEED_COL, F.lit(False))
        if seeds_df is not None:
            terms = union_all([terms, seeds_df.withColumn(_SEED_COL, F.lit(True))])
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(_ORDER_COL))

        def build_window_expr(name: str, agg_type: str) -> Column:
            frame = window.rowsBetween(
                Window.unboundedPreceding, -1 if name in exclusive_cols else 0
            )
            if agg_type == "last":
                return F.last(name, ignorenulls=True).over(frame)
            return _AGG_FUNCTIONS[agg_type](name).over(frame)

        window_exprs = {
            name: build_window_expr(name, agg.fold)
            for name, agg in self.figures.items()
        }
        return (
            terms.withColumns(window_exprs)
            .filter(~F.col(_SEED_COL))
            .drop(_SEED_COL, _BLOCK_COL)
        )


def _partition_by_high_bits(bits: int) -> BlockPartitioner:
    return lambda terms: terms.withColumn(_BLOCK_COL, F.shiftright(_ORDER_COL, bits))


def _partition_by_quantiles(terms: DataFrame) -> DataFrame:
    num_blocks = BLOCKS_PER_PARTITION * int(
        terms.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    positions_df = terms.withColumn(_POSITION_COL, F.col(_ORDER_COL).cast("double"))
    quantiles = positions_df.approxQuantile(
        _POSITION_COL, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits,
        inputCol=_POSITION_COL,
        outputCol=_BLOCK_COL,
        handleInvalid="keep",
    ).transform(positions_df)
    return bucketed_df.withColumn(_BLOCK_COL, F.col(_BLOCK_COL).cast("bigint")).drop(
        _POSITION_COL
    )


def with_position(
    df: DataFrame,
    by: Sequence[str] = (),
    order: str = "seq",
    name: str = "position",
    block_bits: Sequence[int] | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row number per key, sorted by ``order``."""
    numbered_df = RunningAggregator(
        by, order, {name: running_count()}, block_bits
    ).attach(df)
    return numbered_df.withColumn(name, F.col(name) - 1)


def with_runs(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    flag_col: str,
    block_bits: Sequence[int] | None = None,
) -> DataFrame:
    """Return each maximal run of rows where ``flag_col`` is true, plus its terminating row, if any.

    Rows in the same run share a ``run`` value, so group on ``by`` and ``run`` to aggregate them.
    """
    aggregates = {
        "run": preceding_max(F.when(~F.col(flag_col), F.col(order))),
        "_follows_run": previous(F.col(flag_col)),
    }
    runs_df = RunningAggregator(by, order, aggregates, block_bits).attach(df)
    return runs_df.filter(F.col(flag_col) | F.col("_follows_run")).drop("_follows_run")


def with_trailing_window(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    block_size: int = 2**14,
) -> DataFrame:
    """Apply window functions that look back at most ``lookback`` along an integer ``position_col``.

    Each key is split into overlapping blocks by copying the end of each block into the next.
    ``transform`` receives these rows and a per-block window ordered by position. The copied rows
    are dropped from its result.
    """
    size = max(block_size, lookback)
    offset = F.pmod(position_col, F.lit(size))
    block_start = F.col(position_col) - offset
    blocks = F.when(
        offset >= size - lookback, F.array(block_start, block_start + size)
    ).otherwise(F.array(block_start))
    window = Window.partitionBy(*by, _BLOCK_COL).orderBy(position_col)
    result_df = transform(df.withColumn(_BLOCK_COL, F.explode(blocks)), window)
    return result_df.filter(F.col(_BLOCK_COL) == block_start).drop(_BLOCK_COL)
