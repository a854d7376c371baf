"""Group symbols by the correlation of their one-minute returns.

Each pair is compared over its overlapping minutes, so no bound can prune pairs in advance. The
computation is a blocked matrix product: symbols are hash-partitioned into tiles of bounded size, with
enough tile pairs to occupy every core. Symbols with too few returns to be linked are excluded. Each
task computes all correlations for two tiles from six dense matrix products. Tasks never emit the
pairs, even linked ones. They return, per symbol, a link count and one edge that preserves the
connectivity of the symbol's group.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.models.components import connected_components
from marketlens.operators.candles import with_previous_close
from marketlens.session import materialize
from marketlens.shipping import shipped

SYMBOLS_PER_TILE = 1_500
CHANGES_PER_TILE = 8_000_000
_MINUTES_PER_BATCH = 2_048
# Variance below this fraction of the sum of squares is floating-point noise from a constant series.
_EPSILON = 1e-12


def find_correlated_groups(
    candles: DataFrame,
    min_correlation: float = 0.7,
    min_minutes: int = 30,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Return the number of direct ``links``, group ID and group size for each symbol with returns.

    Two symbols are linked if their returns overlap in at least ``min_minutes`` minutes with a Pearson
    correlation of at least ``min_correlation``. A group's ID is its smallest symbol.
    """
    close = F.col("close_price")
    prev_close = F.col("close_before")
    daily_series = materialize(
        with_previous_close(candles)
        .filter((close > 0) & (prev_close > 0))
        .groupBy("symbol", to_utc_date("minute").alias("day"))
        .agg(
            F.collect_list(
                F.struct("clock", (close / prev_close - 1).alias("change"))
            ).alias("series")
        )
        # Two primitive arrays take half the space of one array of structs.
        .select(
            "symbol",
            F.col("series.clock").alias("clocks"),
            F.col("series.change").alias("moves"),
        )
    )
    return_counts = materialize(
        daily_series.groupBy("symbol").agg(F.sum(F.size("moves")).alias("changes"))
    )
    eligible_symbols = return_counts.filter(F.col("changes") >= min_minutes)
    num_symbols, num_returns = eligible_symbols.agg(
        F.count("*"), F.sum("changes")
    ).first()
    min_tiles = math.sqrt(2 * candles.sparkSession.sparkContext.defaultParallelism)
    num_tiles = math.ceil(
        max(
            min_tiles,
            num_symbols / symbols_per_tile,
            (num_returns or 0) / CHANGES_PER_TILE,
        )
    )

    tile, other_tile = F.col("tile"), F.col("other")
    tiled_series = (
        daily_series.join(eligible_symbols, "symbol", "left_semi")
        .withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(num_tiles)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .select(
            F.least(tile, other_tile).alias("row_tile"),
            F.greatest(tile, other_tile).alias("column_tile"),
            (tile <= other_tile).alias("in_rows"),
            (tile >= other_tile).alias("in_columns"),
            "symbol",
            "clocks",
            "moves",
        )
        # AQE would otherwise coalesce partitions by byte size, a poor proxy for their compute cost.
        .repartition(num_tiles * (num_tiles + 1), "row_tile", "column_tile")
    )
    tile_links = materialize(
        tiled_series.groupBy("row_tile", "column_tile").applyInArrow(
            partial(_link_tiles, min_correlation, min_minutes),
            "symbol string, links bigint, anchor string",
        )
    )

    roots = connected_components(tile_links.select("symbol", "anchor")).toDF(
        "symbol", "root"
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    return (
        tile_links.select("symbol", "links")
        .union(return_counts.select("symbol", F.lit(0)))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(roots, "symbol", "left")
        .withColumn("group_id", F.coalesce("root", "symbol"))
        .join(group_sizes, "group_id", "left")
        .select(
            "symbol",
            "links",
            "group_id",
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


@shipped
def _link_tiles(min_correlation, min_minutes, days):
    symbols, series_symbol_idx = np.unique(
        days["symbol"].to_numpy(), return_inverse=True
    )
    rows, columns = (
        np.unique(series_symbol_idx[days[side].to_numpy()])
        for side in ("in_rows", "in_columns")
    )
    minute_arrays, return_arrays = (
        days[name].combine_chunks() for name in ("clocks", "moves")
    )
    symbol_idx = np.repeat(series_symbol_idx, minute_arrays.value_lengths().to_numpy())
    _, minute_idx = np.unique(minute_arrays.flatten().to_numpy(), return_inverse=True)
    returns = return_arrays.flatten().to_numpy()

    n, x, y, xx, yy, xy = _compute_pairwise_sums(
        symbol_idx, minute_idx, returns, len(symbols), rows, columns
    )
    with np.errstate(all="ignore"):
        centered_xx = xx - x * x / n
        centered_yy = yy - y * y / n
        correlation = (xy - x * y / n) / np.sqrt(centered_xx) / np.sqrt(centered_yy)
        has_variance = (centered_xx > _EPSILON * xx) & (centered_yy > _EPSILON * yy)
    adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
    adjacency[np.ix_(rows, columns)] = (
        (n >= min_minutes) & has_variance & (correlation >= min_correlation)
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = symbols[_find_component_roots(adjacency)]
    return pa.table(
        {"symbol": symbols, "links": adjacency.sum(axis=1), "anchor": roots}
    )


def _compute_pairwise_sums(symbol_idx, minute_idx, returns, num_symbols, rows, columns):
    """Return n and the sums of x, y, x^2, y^2 and xy over each row/column symbol pair's overlapping minutes."""
    sums = np.zeros((6, len(rows), len(columns)))
    order = np.argsort(minute_idx, kind="stable")
    batch_boundaries = (
        np.flatnonzero(np.diff(minute_idx[order] // _MINUTES_PER_BATCH)) + 1
    )
    for batch in np.split(order, batch_boundaries):
        offsets = minute_idx[batch] % _MINUTES_PER_BATCH
        values, present = np.zeros((2, num_symbols, offsets.max() + 1))
        values[symbol_idx[batch], offsets], present[symbol_idx[batch], offsets] = (
            returns[batch],
            1,
        )
        x = values[rows]
        has_x = present[rows]
        y = values[columns].T
        has_y = present[columns].T
        sums += [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    return sums


def _find_component_roots(adjacency):
    """Label each node of an adjacency matrix with the smallest node in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
