"""Queries over stored quotes."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import price_response, quote_analytics, quotes, sketches
from marketlens.schemas import ENRICHED_QUOTE, QUOTE_MEASURES
from marketlens.sources.captures import load

_QUALITY = ("total_quotes", "missing_quotes", "dqi")


def quote_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with its relative spread, order imbalance and a completeness flag."""
    enriched_df = quotes.flag_complete(
        quotes.enrich(_load_quote_ticks(spark, data_dir))
    )
    return enriched_df.select("seq", *ENRICHED_QUOTE, "is_complete")


def quote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for all three quote charts, numbered in arrival order overall and per symbol."""
    index_cols = ("seq", "position", "symbol_position", "symbol", "timestamp")
    series_df = quotes.series(_load_quote_ticks(spark, data_dir))
    return series_df.select(*index_cols, "bid_price", "ask_price", *QUOTE_MEASURES)


def spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread chart series, with one point per complete quote."""
    return _build_chart_series(spark, data_dir, "spread")


def bid_ask_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid and ask chart series, with one point per complete quote."""
    return _build_chart_series(spark, data_dir, "bid_ask")


def imbalance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order imbalance chart series, with one point per complete quote."""
    return _build_chart_series(spark, data_dir, "imbalance")


def quote_dqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DQI (fraction of incomplete quotes), overall and per symbol."""
    return quotes.quality_overview(_load_quote_ticks(spark, data_dir))


def running_dqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative DQI across all symbols after each quote."""
    return quotes.running_quality(_load_quote_ticks(spark, data_dir)).select(
        "seq", *_QUALITY
    )


def running_dqi_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative DQI per symbol after each of its quotes."""
    running_dqi_df = quotes.running_quality(
        _load_quote_ticks(spark, data_dir), ["symbol"]
    )
    return running_dqi_df.select("seq", "symbol", *_QUALITY)


def quote_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays and out-of-order quotes per symbol."""
    return quote_analytics.summarize_lateness(_load_quote_ticks(spark, data_dir))


def imbalance_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mid price changes after each quote by time horizon and order imbalance band."""
    return price_response.summarize_by_imbalance(_load_quote_ticks(spark, data_dir))


def quote_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DQI, spread, imbalance and the closing bid and ask per symbol and minute."""
    return quote_analytics.minute_summary(_load_quote_ticks(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily average spread and imbalance, weighted by quote duration."""
    return quote_analytics.time_weighted_measures(_load_quote_ticks(spark, data_dir))


def crossed_market_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a symbol's bid exceeded its ask."""
    return quote_analytics.find_crossed_episodes(_load_quote_ticks(spark, data_dir))


def exchange_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DQI, spread and crossed quotes by ask exchange, bid exchange and exchange pair."""
    return quote_analytics.exchange_quality(_load_quote_ticks(spark, data_dir))


def spread_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's spread series for plotting, preserving peaks and troughs."""
    return quote_analytics.downsample_spread(_load_quote_ticks(spark, data_dir))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the spread per symbol and day."""
    return sketches.spread_quantiles(_load_quote_ticks(spark, data_dir))


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active symbols and price levels per hour, per day and overall."""
    return sketches.estimate_active_symbols(_load_quote_ticks(spark, data_dir))


def busiest_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 1% of a day's quotes, with approximate counts."""
    return sketches.find_frequent_symbols(_load_quote_ticks(spark, data_dir))


def _load_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "quote_ticks")


def _build_chart_series(spark: SparkSession, data_dir: str, chart: str) -> DataFrame:
    return quotes.chart_series(
        quotes.get_complete_quotes(_load_quote_ticks(spark, data_dir)), chart
    )
