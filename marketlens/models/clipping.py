"""Sigma clipping: estimate each symbol's typical spread by removing outliers until convergence.

The retained values always form an interval, so an iteration only tightens two bounds per symbol.
Each iteration is one aggregation over the spreads of unconverged symbols. Partial aggregation before
the shuffle avoids skew from high-volume symbols. Whenever half of the materialized spreads have
converged or been clipped, only the rest are rematerialized, which limits redundant scanning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.columns import union_all
from marketlens.operators.joins import join_lookup
from marketlens.operators.quotes import get_complete_quotes, named
from marketlens.session import materialize

# Retain values exactly on a clipping bound regardless of floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip_spreads(quotes: DataFrame, n_sigma: float = 3.5) -> DataFrame:
    """Return per-symbol statistics after iteratively clipping spreads at ``n_sigma`` standard deviations."""
    if n_sigma < 1:
        raise ValueError(f"Under one deviation every value could go, got {n_sigma}.")
    spread = F.col("spread")
    min_spread = F.col("min_spread")
    max_spread = F.col("max_spread")
    lower, upper = (
        F.col("mean_spread")
        + sign * n_sigma * _TOLERANCE_FACTOR * F.col("stddev_spread")
        for sign in (-1, 1)
    )
    has_outliers = (
        (min_spread < max_spread)
        & ~F.isnan(lower)
        & ((min_spread < lower) | (max_spread > upper))
    )
    aggregates = [
        F.count("*").alias("kept"),
        F.avg(spread).alias("mean_spread"),
        F.stddev_pop(spread).alias("stddev_spread"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
    ]

    complete_quotes = get_complete_quotes(named(quotes))
    spreads = materialize(
        complete_quotes.select("seq", "symbol", F.col("bid_ask_spread").alias("spread"))
    )
    stats = materialize(
        spreads.groupBy("symbol").agg(F.count("*").alias("total"), *aggregates)
    )
    converged, materialized_count = [], None
    while True:
        converged.append(
            stats.filter(~has_outliers).withColumn("rounds", F.lit(len(converged)))
        )
        total_count, active_count = stats.agg(
            F.sum("total"), F.sum(F.when(has_outliers, F.col("kept")))
        ).first()
        if not active_count:
            break
        bounds = stats.filter(has_outliers).select(
            "symbol",
            "total",
            F.greatest(min_spread, lower).alias("low"),
            F.least(max_spread, upper).alias("high"),
        )
        inliers = join_lookup(spreads, bounds, ["symbol"], is_stored=True).filter(
            "spread BETWEEN low AND high"
        )
        if 2 * active_count <= (
            materialized_count := materialized_count or total_count
        ):
            inliers = materialize(inliers)
            materialized_count = active_count
            spreads = inliers.select(*spreads.columns)
        stats = materialize(inliers.groupBy("symbol", "total").agg(*aggregates))
    removed_count = (F.col("total") - F.col("kept")).alias("removed")
    return union_all(converged).select(
        "symbol", "kept", removed_count, "rounds", *stats.columns[3:]
    )
