"""Queries over stored bars, some combined with stored quotes."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import bars, candles, cross_market
from marketlens.operators.quotes import named
from marketlens.operators.smoothing import with_ema
from marketlens.sources.captures import load


def load_keyed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars with a non-null symbol, valid or not. The dashboard ignores all others."""
    return named(_bars(spark, data_dir))


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that pass validation and are plotted on the dashboard."""
    return bars.valid_bars(_bars(spark, data_dir))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that have a symbol but fail validation, with their invalid fields."""
    return bars.rejected_bars(_bars(spark, data_dir))


def ohlcv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's valid bars in arrival order, with the running maximum volume."""
    return bars.history(_bars(spark, data_dir))


def candlestick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candlestick chart series, with one candle per valid bar."""
    return bars.select_chart_series(valid_bars(spark, data_dir), "candlestick")


def close_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and volume chart series, with one point per valid bar."""
    return bars.select_chart_series(valid_bars(spark, data_dir), "close_volume")


def symbol_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar symbols in first-seen order, with bar counts, maximum volume and axis limit."""
    metric_cols = ("valid_bars", "rejected_bars", "max_volume", "volume_axis_max")
    return bars.registry(_bars(spark, data_dir)).select(
        "symbol", "first_seq", "position", *metric_cols
    )


def symbol_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume-weighted average close over its full history."""
    return bars.vwap_totals(_bars(spark, data_dir))


def close_percentage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid bar with its symbol's previous close and the percentage change from it."""
    return bars.with_trends(valid_bars(spark, data_dir)).select(
        "seq",
        "symbol",
        "timestamp",
        "close_price",
        "prev_close_price",
        "percentage_change",
    )


def close_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid bar with the exponential moving average (span 20) of its symbol's close price."""
    return with_ema(valid_bars(spark, data_dir).select("seq", "symbol", "close_price"))


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that pass validation but fail consistency checks."""
    flag_cols = (
        "high_below_low",
        "open_outside",
        "close_outside",
        "has_negative",
        "bad_time",
    )
    return bars.find_inconsistent_bars(_bars(spark, data_dir)).select(
        "seq", "symbol", "timestamp", *flag_cols
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps (consecutive missing minutes) in each symbol's bars."""
    return candles.gaps(_load_candles(spark, data_dir))


def bar_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to a continuous minute grid, forward-filling the close price."""
    return candles.fill_minute_grid(_load_candles(spark, data_dir))


def bar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to five-minute, fifteen-minute, hourly and daily candles."""
    return candles.resample(_load_candles(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running intraday VWAP and each close's deviation from it."""
    return candles.session_vwap(_load_candles(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling thirty-minute volatility of each symbol's minute-to-minute price change."""
    return candles.rolling_volatility(_load_candles(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return candles.find_top_movers(_load_candles(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with at least five times the mean volume of the preceding twenty bars."""
    return candles.find_volume_spikes(_load_candles(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in quotes and in bars."""
    return cross_market.distinct_symbols(
        load(spark, data_dir, "quote_ticks"), _bars(spark, data_dir)
    )


def daily_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote quality, spread, bar quality, volume and VWAP per symbol and day."""
    ticks_df, bars_df = (
        load(spark, data_dir, name) for name in ("quote_ticks", "minute_bars")
    )
    return cross_market.build_daily_report(ticks_df, bars_df)


def bar_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the quote prevailing at its close, and compare the close price to that quote."""
    return cross_market.join_prevailing_quotes(
        _bars(spark, data_dir), load(spark, data_dir, "quote_ticks")
    )


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "minute_bars").drop("received_at")


def _load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.build_minute_candles(_bars(spark, data_dir))
