"""Event-time analyses of bars.

All start from ``build_minute_candles``, which deduplicates to one row per symbol and minute. A window
partitioned by symbol and day therefore holds at most 1,440 rows, regardless of duplicate bars.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.functions import market
from marketlens.functions.clock import (
    MINUTE,
    time_bucket_index,
    period_start,
    add_micros,
    to_utc_date,
)
from marketlens.operators.bars import valid_bars
from marketlens.operators.quotes import parse_event_time
from marketlens.operators.running import (
    RunningAggregator,
    previous,
    with_position,
    with_trailing_window,
)
from marketlens.schemas import OHLCV
from marketlens.session import materialize

# Positions are counted in blocks of 2**14 minutes, about eleven days.
_MINUTE_BLOCKS = (14,)


def build_minute_candles(bars: DataFrame) -> DataFrame:
    """Deduplicate valid bars by symbol and event-time minute, keeping the latest arrival."""
    return (
        parse_event_time(valid_bars(bars))
        .groupBy("symbol", period_start("event_time", MINUTE).alias("minute"))
        .agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in OHLCV),
        )
    )


def gaps(candles: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between consecutive candles of the same symbol and UTC day."""
    missing_minutes = (
        time_bucket_index("minute", MINUTE) - time_bucket_index("before", MINUTE) - 1
    )
    return (
        candles.withColumn("before", F.lag("minute").over(_intraday_window()))
        .filter(missing_minutes > 0)
        .select(
            "symbol",
            add_micros("before", MINUTE).alias("gap_start"),
            add_micros("minute", -MINUTE).alias("gap_end"),
            missing_minutes.cast("int").alias("missing_minutes"),
        )
    )


def fill_minute_grid(candles: DataFrame) -> DataFrame:
    """Forward-fill each symbol from its first candle onto a shared minute grid, adding ``stale_minutes``.

    A UTC day's session runs from the first to the last candle of any symbol. Missing minutes get the
    last close, however old, and zero volume. To avoid a join, each candle is exploded into the minutes
    up to its symbol's next candle, and the session bounds (one row per day) are inlined as a literal.
    """
    indexed_candles = materialize(_with_minute_index(candles))
    bounds = (
        indexed_candles.groupBy(to_utc_date("minute"))
        .agg(F.min("clock"), F.max("clock"))
        .collect()
    )
    sessions = F.from_json(
        F.lit(
            json.dumps([{"open": first, "close": last} for _, first, last in bounds])
        ),
        "array<struct<open: bigint, close: bigint>>",
    )
    lead_aggregator = RunningAggregator(
        ["symbol"], "_back", {"_next": previous(F.col("clock"))}, _MINUTE_BLOCKS
    )
    fill_end = F.coalesce(
        F.col("_next") - 1, F.lit(max((last for _, _, last in bounds), default=0))
    )
    overlapping_sessions = F.filter(
        sessions,
        lambda session: (session["close"] >= F.col("clock"))
        & (session["open"] <= fill_end),
    )
    minutes = F.sequence(
        F.greatest("clock", "_session.open"), F.least(fill_end, F.col("_session.close"))
    )
    stale_minutes = F.col("_minute") - F.col("clock")
    prices = [
        F.when(stale_minutes == 0, F.col(name))
        .otherwise(F.col("close_price"))
        .alias(name)
        for name in list(OHLCV)[:4]
    ]
    return (
        lead_aggregator.attach(indexed_candles.withColumn("_back", -F.col("clock")))
        .withColumn("_session", F.explode(overlapping_sessions))
        .withColumn("_minute", F.explode(minutes))
        .select(
            "symbol",
            F.timestamp_micros(F.col("_minute") * MINUTE).alias("minute"),
            *prices,
            F.when(stale_minutes == 0, F.col("volume")).otherwise(0.0).alias("volume"),
            stale_minutes.alias("stale_minutes"),
        )
    )


def resample(
    candles: DataFrame, widths: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Resample candles to each width in minutes, aligned to UTC midnight. Widths must divide a day."""
    if any(width < 1 or 1440 % width for width in widths):
        raise ValueError(
            f"Widths must divide a day of 1440 minutes, got {list(widths)}."
        )
    periods = [
        F.struct(
            F.lit(width).alias("width_minutes"),
            period_start("minute", width * MINUTE).alias("period_start"),
        )
        for width in dict.fromkeys(widths)
    ]
    return (
        candles.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "width_minutes", "period_start")
        .agg(
            F.min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "minute").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def session_vwap(candles: DataFrame) -> DataFrame:
    """Compute the cumulative VWAP within each UTC day and each close's percentage deviation from it."""
    cumulative_window = _intraday_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        "price_volume_sum": F.sum(market.traded_value()).over(cumulative_window),
        "total_volume": F.sum("volume").over(cumulative_window),
    }
    return (
        candles.withColumns(sums)
        .select(
            "symbol",
            "minute",
            "close_price",
            "total_volume",
            market.vwap().alias("vwap"),
        )
        .withColumn("deviation_pct", market.percentage_change("close_price", "vwap"))
    )


def with_previous_close(candles: DataFrame) -> DataFrame:
    """Add the previous minute's close as ``close_before``, dropping candles that have none."""
    return with_trailing_window(
        _with_minute_index(candles), ["symbol"], "clock", 1, _lag_previous_close
    )


def rolling_volatility(candles: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Compute the sample standard deviation of one-minute percentage changes over a trailing time window."""

    def add_volatility(rows: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rangeBetween(1 - window_minutes, Window.currentRow)
        change = market.percentage_change("close_price", "close_before")
        aggregates = {
            "changes": F.count("*").over(trailing_window).cast("int"),
            "volatility": F.stddev_samp("percentage_change").over(trailing_window),
        }
        changes = _lag_previous_close(rows, window).withColumn(
            "percentage_change", change
        )
        return changes.withColumns(aggregates)

    volatility_df = with_trailing_window(
        _with_minute_index(candles), ["symbol"], "clock", window_minutes, add_volatility
    )
    return volatility_df.select(
        "symbol", "minute", "percentage_change", "changes", "volatility"
    )


def find_volume_spikes(
    candles: DataFrame, lookback: int = 20, factor: float = 5.0
) -> DataFrame:
    """Return candles with at least ``factor`` times the mean volume of the previous ``lookback`` candles."""

    def add_baseline(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "baseline", F.avg("volume").over(window.rowsBetween(-lookback, -1))
        )

    indexed_candles = with_position(
        _with_minute_index(candles), ["symbol"], "clock", block_bits=_MINUTE_BLOCKS
    )
    baseline = F.col("baseline")
    volume = F.col("volume")
    return (
        with_trailing_window(
            indexed_candles, ["symbol"], "position", lookback, add_baseline
        )
        .filter(
            (F.col("position") >= lookback)
            & (baseline > 0)
            & (volume >= factor * baseline)
        )
        .select(
            "symbol", "minute", "volume", "baseline", (volume / baseline).alias("ratio")
        )
    )


def find_top_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each UTC day's top gainers and losers by percentage change from first open to last close."""
    change = F.col("change_pct")
    daily_changes = (
        candles.groupBy("symbol", to_utc_date("minute").alias("day"))
        .agg(
            F.min_by("open_price", "minute").alias("day_open"),
            F.max_by("close_price", "minute").alias("day_close"),
        )
        .withColumn("change_pct", market.percentage_change("day_close", "day_open"))
        .filter((F.col("day_open") > 0) & (F.col("day_close") > 0) & (change != 0))
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    # The rank limit is pushed down before the shuffle, so no task receives all of a day's symbols.
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        daily_changes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "side", "place", "symbol", "day_open", "day_close", "change_pct")
    )


def _intraday_window() -> WindowSpec:
    return Window.partitionBy("symbol", to_utc_date("minute")).orderBy("minute")


def _with_minute_index(candles: DataFrame) -> DataFrame:
    return candles.withColumn("clock", time_bucket_index("minute", MINUTE))


def _lag_previous_close(rows: DataFrame, window: WindowSpec) -> DataFrame:
    prev_close = F.max("close_price").over(window.rangeBetween(-1, -1))
    return rows.withColumn("close_before", prev_close).filter(
        F.col("close_before").isNotNull()
    )
