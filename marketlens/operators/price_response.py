"""Evaluate order imbalance as a signal by measuring mid price moves at fixed horizons after each quote."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import DAY, MINUTE, SECOND, floor_to_multiple
from marketlens.operators.columns import union_all
from marketlens.operators.joins import join_lookup
from marketlens.operators.quotes import parse_event_time
from marketlens.operators.running import (
    MICROSECOND_BLOCK_BITS,
    RunningAggregator,
    running_max,
    running_sum,
)
from marketlens.session import materialize

BANDS = 10
# Duration of the per-symbol block sorted by one task. Longer blocks mean fewer cross-block lookups but larger partitions.
STRETCH = 15 * MINUTE
_GROUP = ["symbol", "horizon_seconds", "band"]
_ANSWER = [*_GROUP, "mid", "later_mid", "quotes"]


def summarize_by_imbalance(
    quotes: DataFrame, horizons: Sequence[int] = (1, 10, 60, 300)
) -> DataFrame:
    """Compute up and down counts and the median price move per symbol, horizon and imbalance band.

    Bands split the ask's share of the total quoted size into ten equal-width buckets. Only quotes with
    an event time, positive sizes and an ask at or above a positive bid are used. Moves are measured in
    basis points, to the latest mid at or before the horizon. Horizons that extend past the symbol's
    last quote of the UTC day are excluded.
    """
    ask_size = F.col("ask_size").cast("bigint")
    bid_size = F.col("bid_size")
    is_valid = (
        (F.col("ask_price") >= F.col("bid_price"))
        & (F.col("bid_price") > 0)
        & (ask_size > 0)
        & (bid_size > 0)
    )
    valid_quotes = materialize(
        parse_event_time(quotes.filter(is_valid)).select(
            "seq",
            "symbol",
            F.unix_micros("event_time").alias("at"),
            ((F.col("ask_price") + F.col("bid_price")) / 2).alias("mid"),
            F.call_function("div", BANDS * ask_size, ask_size + bid_size)
            .cast("int")
            .alias("band"),
        )
    )
    return _compute_exact_medians(materialize(_moves(valid_quotes, horizons)))


def _moves(valid_quotes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Count ``quotes`` per symbol, horizon, band and price move."""
    horizons = list(dict.fromkeys(horizons))
    day = floor_to_multiple(F.col("at"), DAY)
    day_ends = valid_quotes.groupBy("symbol", day.alias("day")).agg(
        F.max("at").alias("day_end")
    )
    with_day_end = join_lookup(
        valid_quotes.withColumn("day", day), day_ends, ["symbol", "day"]
    )
    with_later_mid = union_all(
        [
            _lookup_mid_within_blocks(with_day_end, horizons),
            _lookup_mid_across_blocks(valid_quotes, with_day_end, horizons),
        ]
    )
    move_bps = (F.col("later_mid") - F.col("mid")) / F.col("mid") * 10_000
    return with_later_mid.groupBy(*_GROUP, move_bps.alias("move")).agg(
        F.sum("quotes").alias("quotes")
    )


def _lookup_mid_within_blocks(
    with_day_end: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Look up ``later_mid`` for target times in the quote's own block. Quotes are shuffled once for all horizons."""
    # Collapse quotes that are resent or stuck at one timestamp into a single row with a count.
    deduplicated = with_day_end.groupBy("symbol", "day_end", "at", "mid", "band").agg(
        F.max("seq").alias("seq"), F.count("*").alias("quotes")
    )
    block_window = Window.partitionBy(
        "symbol", floor_to_multiple(F.col("at"), STRETCH)
    ).orderBy("at")

    def get_mid_at_horizon(seconds: int) -> Column:
        latest = F.max(_ordered_mid()).over(
            block_window.rangeBetween(Window.unboundedPreceding, seconds * SECOND)
        )
        return F.struct(
            F.lit(seconds).alias("horizon_seconds"), latest["mid"].alias("later_mid")
        )

    with_later_mid = deduplicated.withColumn(
        "outlooks", F.array(*map(get_mid_at_horizon, horizons))
    ).select("*", F.inline("outlooks"))
    return with_later_mid.filter(
        _is_target_in_block() & (_target_time() <= F.col("day_end"))
    ).select(*_ANSWER)


def _lookup_mid_across_blocks(
    valid_quotes: DataFrame, with_day_end: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Look up ``later_mid`` for the remaining target times by merging them with candidate quotes on one timeline."""
    # These targets are at most ``max_offset`` into a block, so beyond that only the block's last quote is needed.
    max_offset = max(horizons) * SECOND if min(horizons) >= 0 else STRETCH
    time_bucket = F.least("at", floor_to_multiple(F.col("at"), STRETCH) + max_offset)
    candidates = (
        valid_quotes.groupBy("symbol", time_bucket)
        .agg(F.max(_ordered_mid()).alias("mark"))
        .select("symbol", "mark.at", "mark")
    )
    targets = (
        with_day_end.withColumn(
            "horizon_seconds", F.explode(F.array(*map(F.lit, horizons)))
        )
        .filter(~_is_target_in_block() & (_target_time() <= F.col("day_end")))
        .groupBy(*_GROUP, _target_time().alias("at"), "mid")
        .agg(F.count("*").alias("quotes"))
    )
    # Candidates get even sort keys and targets odd ones, so tied targets all see the same candidates.
    timeline = union_all([candidates, targets]).withColumn(
        "place", 2 * F.col("at") + F.col("mark").isNull().cast("int")
    )
    with_latest = RunningAggregator(
        ["symbol"],
        "place",
        {"latest": running_max(F.col("mark"))},
        MICROSECOND_BLOCK_BITS,
    ).attach(timeline)
    return (
        with_latest.filter(F.col("mark").isNull())
        .withColumn("later_mid", F.col("latest.mid"))
        .select(*_ANSWER)
    )


def _ordered_mid() -> Column:
    """Wrap the mid price in a struct that sorts by event time and then by ``seq``."""
    return F.struct("at", "seq", "mid")


def _target_time() -> Column:
    return F.col("at") + F.col("horizon_seconds").cast("bigint") * SECOND


def _is_target_in_block() -> Column:
    """Check whether the target time falls between the quote's event time and the end of its block."""
    return (_target_time() >= F.col("at")) & (
        _target_time() < floor_to_multiple(F.col("at"), STRETCH) + STRETCH
    )


def _compute_exact_medians(moves: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts, without collecting a whole group in one task."""
    quote_count, move = F.col("quotes"), F.col("move")
    totals = moves.groupBy(*_GROUP).agg(
        F.sum(quote_count).alias("total"),
        F.sum(F.when(move > 0, quote_count).otherwise(0)).alias("ups"),
        F.sum(F.when(move < 0, quote_count).otherwise(0)).alias("downs"),
    )
    running_counts = RunningAggregator(
        _GROUP, "move", {"through": running_sum(quote_count)}
    ).attach(moves)
    preceding_count = F.col("through") - quote_count
    cumulative_count = F.col("through")
    total = F.col("total")
    with_totals = join_lookup(running_counts, totals, _GROUP, spread_by=["move"])
    median_rows = with_totals.filter(
        (2 * preceding_count <= total) & (2 * cumulative_count >= total)
    )
    medians = median_rows.groupBy(*_GROUP, "total", "ups", "downs").agg(
        F.avg(move).alias("median_move_bps")
    )
    return medians.withColumnRenamed("total", "quotes")
