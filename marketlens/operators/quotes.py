"""Quote enrichment, chart series and the data quality index (DQI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import event_time
from marketlens.functions.market import (
    bid_ask_spread,
    dqi,
    is_complete_quote,
    order_imbalance,
)
from marketlens.operators.columns import (
    compute_subtotals,
    summed_count,
    with_column_evaluated_once,
)
from marketlens.operators.running import RunningAggregator, running_count, with_position
from marketlens.session import materialize

# Columns that each chart plots against the quote timestamp.
CHARTS = {
    "spread": ("bid_ask_spread",),
    "bid_ask": ("bid_price", "ask_price"),
    "imbalance": ("order_imbalance",),
}


def enrich(quotes: DataFrame) -> DataFrame:
    """Add ``bid_ask_spread`` and ``order_imbalance``."""
    return quotes.withColumns(
        {"bid_ask_spread": bid_ask_spread(), "order_imbalance": order_imbalance()}
    )


def flag_complete(quotes: DataFrame) -> DataFrame:
    """Add ``is_complete``."""
    return quotes.withColumn("is_complete", is_complete_quote())


def get_complete_quotes(quotes: DataFrame) -> DataFrame:
    """Return complete quotes, enriched with spread and order imbalance."""
    return enrich(quotes.filter(is_complete_quote()))


def named(df: DataFrame) -> DataFrame:
    """Return quotes or bars with a non-null symbol. Empty strings are kept."""
    return df.filter(F.col("symbol").isNotNull())


def parse_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` to quotes or bars, dropping rows without a symbol or a parseable timestamp."""
    parsed_df = with_column_evaluated_once(named(df), "event_time", event_time())
    return parsed_df.filter(F.col("event_time").isNotNull())


def series(quotes: DataFrame) -> DataFrame:
    """Number complete quotes in arrival order, both globally and per symbol."""
    numbered_df = materialize(with_position(get_complete_quotes(quotes)))
    return with_position(numbered_df, ["symbol"], name="symbol_position")


def chart_series(enriched_df: DataFrame, chart: str) -> DataFrame:
    """Select the columns for one of the ``CHARTS`` from complete, enriched quotes."""
    return enriched_df.select("seq", "symbol", "timestamp", *CHARTS[chart])


def quality_counts() -> list[Column]:
    """Return the ``total_quotes`` and ``missing_quotes`` aggregate expressions."""
    return [
        F.count("*").alias("total_quotes"),
        F.count_if(~is_complete_quote()).alias("missing_quotes"),
    ]


def if_complete(value: Column) -> Column:
    """Return ``value`` for complete quotes and null otherwise, so aggregates skip incomplete quotes."""
    return F.when(is_complete_quote(), value)


def quality(quotes: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute total and missing quote counts and DQI per group, for batch or streaming input."""
    return quotes.groupBy(*by).agg(*quality_counts()).withColumn("dqi", dqi())


def quality_overview(quotes: DataFrame) -> DataFrame:
    """Compute per-symbol and overall DQI in a single pass."""
    return compute_subtotals(
        quality(quotes, ["symbol"]),
        "scope",
        {"symbol": ["symbol"], "all": []},
        summed_count("total_quotes"),
        summed_count("missing_quotes"),
    ).withColumn("dqi", dqi())


def running_quality(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative total and missing quote counts and DQI to each quote."""
    counts = {
        "total_quotes": running_count(),
        "missing_quotes": running_count(~is_complete_quote()),
    }
    return RunningAggregator(by, "seq", counts).attach(quotes).withColumn("dqi", dqi())
