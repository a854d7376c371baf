"""Joins and reports that combine quotes and bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import market
from marketlens.functions.clock import MINUTE, add_micros, to_utc_date
from marketlens.operators.bars import when_valid_bar, valid_bars
from marketlens.operators.columns import union_all
from marketlens.operators.joins import join_asof, sum_over_next_minute
from marketlens.operators.quotes import (
    get_complete_quotes,
    if_complete,
    named,
    quality_counts,
    parse_event_time,
)


def distinct_symbols(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the distinct symbols for each ``kind``, including null."""
    sources = {"quote": quotes, "bar": bars}
    labelled_dfs = (
        df.select(F.lit(kind).alias("kind"), "symbol") for kind, df in sources.items()
    )
    return union_all(labelled_dfs).distinct()


def build_daily_report(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Report quote quality, spread, bar quality, volume and VWAP per symbol and UTC arrival date."""
    keys = ["symbol", to_utc_date("received_at").alias("day")]
    daily_quote_stats = (
        named(quotes)
        .groupBy(*keys)
        .agg(
            *quality_counts(),
            F.avg(if_complete(market.bid_ask_spread())).alias("mean_spread"),
        )
    )
    daily_bar_stats = (
        named(bars)
        .groupBy(*keys)
        .agg(
            F.count_if(market.is_valid_bar()).alias("valid_bars"),
            F.count_if(~market.is_valid_bar()).alias("rejected_bars"),
            F.sum(when_valid_bar(F.col("volume"))).alias("total_volume"),
            F.sum(when_valid_bar(market.traded_value())).alias("price_volume_sum"),
        )
    )
    return (
        daily_quote_stats.join(daily_bar_stats, ["symbol", "day"], "full")
        .fillna(0, ["total_quotes", "valid_bars", "rejected_bars"])
        .select(
            "symbol",
            "day",
            "total_quotes",
            market.dqi().alias("dqi"),
            "mean_spread",
            "valid_bars",
            "rejected_bars",
            "total_volume",
            market.vwap().alias("vwap"),
        )
    )


def join_prevailing_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each valid bar to the latest complete quote before the bar's end.

    ``close_side`` indicates whether the close is below, inside or above the quoted spread.
    """
    bar_closes = parse_event_time(valid_bars(bars)).select(
        "seq",
        "symbol",
        add_micros("event_time", MINUTE).alias("bar_end"),
        "close_price",
    )
    quote_prices = parse_event_time(get_complete_quotes(quotes)).select(
        "symbol", "seq", "event_time", "bid_price", "ask_price"
    )
    close = F.col("close_price")
    quote = F.col("latest")
    close_side = (
        F.when(close < quote["bid_price"], "below")
        .when(close > quote["ask_price"], "above")
        .when(quote.isNotNull(), "inside")
    )
    return join_asof(
        bar_closes, quote_prices, ["symbol"], "bar_end", "event_time"
    ).select(
        *bar_closes.columns,
        quote["seq"].alias("quote_seq"),
        "latest.bid_price",
        "latest.ask_price",
        (F.unix_micros("bar_end") - F.unix_micros(quote["event_time"])).alias(
            "quote_age_us"
        ),
        close_side.alias("close_side"),
    )


def aggregate_quotes_per_bar(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the quote count, mean spread and mean imbalance over each bar's one-minute interval.

    Both inputs require ``seq``, ``symbol`` and ``event_time``. Quotes also require
    ``bid_ask_spread`` and ``order_imbalance``.
    """
    bar_starts = bars.select("seq", "symbol", F.col("event_time").alias("bar_start"))
    sums = {
        "quotes": F.lit(1),
        "spread_sum": F.col("bid_ask_spread"),
        "imbalance_sum": F.col("order_imbalance"),
    }
    return sum_over_next_minute(
        bar_starts, quotes, ["symbol"], "bar_start", "event_time", sums
    ).select(
        *bar_starts.columns,
        F.coalesce("quotes", F.lit(0)).alias("quotes"),
        F.try_divide("spread_sum", "quotes").alias("mean_spread"),
        F.try_divide("imbalance_sum", "quotes").alias("mean_imbalance"),
    )
