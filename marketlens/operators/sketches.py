"""Approximate aggregates using mergeable sketches: one pass, fixed memory per group and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import DAY, HOUR, event_time, period_start, to_utc_date
from marketlens.operators.columns import compute_subtotals, summed_count
from marketlens.operators.progress import phase_durations
from marketlens.operators.quotes import get_complete_quotes, named

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Quantile rank error is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8 percent above that.
DISTINCT_SKETCH_BITS = 14
# Frequent item count error is at most roughly group size / (TRACKED_ITEMS / 2).
TRACKED_ITEMS = 10_000


def spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 spreads per symbol and UTC arrival date."""
    keys = ["symbol", to_utc_date("received_at").alias("day")]
    return _quantiles(
        get_complete_quotes(named(quotes)), keys, "bid_ask_spread", "quotes"
    )


def phase_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations (ms) per UTC day and batch phase, across all queries."""
    dated_df = reports.withColumn("day", to_utc_date(event_time())).filter(
        F.col("day").isNotNull()
    )
    return _quantiles(
        phase_durations(dated_df), ["day", "phase"], "ms", "reports", "_ms"
    )


def estimate_active_symbols(quotes: DataFrame) -> DataFrame:
    """Estimate distinct symbol and price level counts per UTC hour, per day and overall.

    Only hourly sketches are built from rows; daily and overall counts merge those sketches. A merged
    theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    has_prices = F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull()
    hash_exprs = {
        "symbols": F.xxhash64("symbol"),
        "price_levels": F.when(
            has_prices, F.xxhash64("symbol", "bid_price", "ask_price")
        ),
    }
    hourly_df = (
        named(quotes)
        .groupBy(period_start("received_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("quotes"),
            *(
                F.theta_sketch_agg(hash_expr, DISTINCT_SKETCH_BITS).alias(name)
                for name, hash_expr in hash_exprs.items()
            ),
        )
        .withColumn("day", period_start("hour", DAY))
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in hash_exprs
    ]
    grouping_sets = {"hour": ["hour"], "day": ["day"], "all": []}
    return compute_subtotals(
        hourly_df, "scope", grouping_sets, summed_count("quotes"), *estimates
    ).select(
        "scope", F.coalesce("hour", "day").alias("period_start"), "quotes", *hash_exprs
    )


def find_frequent_symbols(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols that account for at least ``min_share`` of a UTC day's quotes.

    The result is approximate and may include less frequent symbols, but none below ``min_share / 2``.
    """
    if not 20 / TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(
            f"The share must lie between {20 / TRACKED_ITEMS} and 1, got {min_share}."
        )
    # At most this many symbols can each account for min_share / 2 of the quotes.
    max_candidates = int(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(max_candidates), F.lit(TRACKED_ITEMS)
    )
    return (
        named(quotes)
        .groupBy(to_utc_date("received_at").alias("day"))
        .agg(F.count("*").alias("day_quotes"), top_k.alias("frequent"))
        .select(
            "day",
            "day_quotes",
            F.inline("frequent").alias("symbol", "estimated_quotes"),
        )
        .filter(F.col("estimated_quotes") >= 0.75 * min_share * F.col("day_quotes"))
        .select("day", "symbol", "day_quotes", "estimated_quotes")
    )


def _quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: str,
    count_col: str,
    suffix: str = "",
) -> DataFrame:
    quantiles = F.percentile_approx(
        value_col, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = {
        name + suffix: F.get("_levels", index) for index, name in enumerate(QUANTILES)
    }
    summary_df = df.groupBy(*keys).agg(
        F.count("*").alias(count_col), quantiles.alias("_levels")
    )
    return summary_df.withColumns(quantile_cols).drop("_levels")
