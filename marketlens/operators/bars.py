"""Bar validation, per-symbol histories, VWAP and percentage change, all in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import market
from marketlens.functions.clock import MINUTE, event_time
from marketlens.operators.columns import concat_matching_names
from marketlens.operators.quotes import named
from marketlens.operators.running import (
    RunningAggregator,
    running_count,
    running_max,
    previous,
    running_sum,
    with_position,
)
from marketlens.schemas import OHLCV

# Columns that each chart plots against the bar's timestamp.
CHARTS = {
    "candlestick": ("open_price", "high_price", "low_price", "close_price"),
    "close_volume": ("close_price", "volume"),
}


def valid_bars(bars: DataFrame) -> DataFrame:
    """Return bars that have a symbol, a timestamp and all OHLCV values."""
    return bars.filter(market.is_valid_bar())


def rejected_bars(bars: DataFrame) -> DataFrame:
    """Return bars that have a symbol but fail validation, with their ``failed_fields``."""
    failures = {
        name: ~check for name, check in market.bar_completeness_checks().items()
    }
    rejected = named(bars).filter(~market.is_valid_bar())
    return rejected.withColumn("failed_fields", concat_matching_names(failures))


def when_valid_bar(value: Column) -> Column:
    """Return ``value`` for valid bars and null otherwise, so that aggregates skip invalid bars."""
    return F.when(market.is_valid_bar(), value)


def history(bars: DataFrame) -> DataFrame:
    """Return valid bars with their per-symbol ``position`` and running maximum volume."""
    aggregates = {
        "position": running_count(),
        "max_volume": running_max(F.col("volume")),
    }
    return (
        RunningAggregator(["symbol"], "seq", aggregates)
        .attach(valid_bars(bars))
        .withColumns(
            {
                "position": F.col("position") - 1,
                "volume_axis_max": market.volume_axis_max(),
            }
        )
    )


def select_chart_series(valid_df: DataFrame, chart: str) -> DataFrame:
    """Select the columns of valid bars needed to plot one of the ``CHARTS``."""
    return valid_df.select("seq", "symbol", "timestamp", *CHARTS[chart])


def symbol_state(bars: DataFrame) -> DataFrame:
    """Aggregate each symbol's first arrival, bar counts and maximum volume.

    Includes symbols with no valid bars. Supports streaming input.
    """
    return (
        named(bars)
        .groupBy("symbol")
        .agg(
            F.min("seq").alias("first_seq"),
            F.count_if(market.is_valid_bar()).alias("valid_bars"),
            F.count_if(~market.is_valid_bar()).alias("rejected_bars"),
            F.max(when_valid_bar(F.col("volume"))).alias("max_volume"),
        )
        .withColumn("volume_axis_max", market.volume_axis_max())
    )


def registry(bars: DataFrame) -> DataFrame:
    """Return ``symbol_state`` with symbols numbered in order of first arrival."""
    return with_position(symbol_state(bars), order="first_seq")


def vwap_totals(bars: DataFrame) -> DataFrame:
    """Compute each symbol's VWAP and its component sums over valid bars. Supports streaming input."""
    return (
        valid_bars(bars)
        .groupBy("symbol")
        .agg(
            F.sum(market.traded_value()).alias("price_volume_sum"),
            F.sum("volume").alias("total_volume"),
        )
        .withColumn("vwap", market.vwap())
    )


def trend_aggregates() -> RunningAggregator:
    """Build the per-symbol aggregator for ``with_trends``. Its final values serve as streaming state."""
    aggregates = {
        "price_volume_sum": running_sum(market.traded_value()),
        "total_volume": running_sum(F.col("volume")),
        "prev_close_price": previous(F.col("close_price")),
    }
    return RunningAggregator(["symbol"], "seq", aggregates)


def with_trends(valid_df: DataFrame) -> DataFrame:
    """Add the running VWAP, previous close and percentage change to valid bars."""
    return with_trend_ratios(trend_aggregates().attach(valid_df))


def with_trend_ratios(df: DataFrame) -> DataFrame:
    """Add the VWAP and percentage change to bars that have the ``trend_aggregates`` columns."""
    change = market.percentage_change("close_price", "prev_close_price")
    return df.withColumns({"vwap": market.vwap(), "percentage_change": change})


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return valid bars that fail a consistency check, with one flag column per check."""
    high = F.col("high_price")
    low = F.col("low_price")
    is_minute_aligned = F.pmod(F.unix_micros(event_time()), F.lit(MINUTE)).eqNullSafe(0)
    flags = {
        "high_below_low": high < low,
        "open_outside": ~F.col("open_price").between(low, high),
        "close_outside": ~F.col("close_price").between(low, high),
        "has_negative": F.least(*OHLCV) < 0,
        "bad_time": ~is_minute_aligned,
    }
    return valid_bars(bars).withColumns(flags).filter(F.greatest(*flags))
