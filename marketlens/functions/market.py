"""Metrics and validation rules for quotes and bars.

The predicates never return null, so every row matches either a predicate or its negation.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schemas import OHLCV

# Upper limit of a chart's volume axis, as a fraction of the maximum volume.
VOLUME_AXIS_RATIO = 0.5
# Quotes are tagged with an integer from 0 to this value, inclusive.
MAX_RANDOM_TAG = 100


def bid_ask_spread() -> Column:
    """Return the spread relative to the ask; negative in a crossed market, null if the ask is zero."""
    ask = F.col("ask_price")
    return F.try_divide(ask - F.col("bid_price"), ask)


def order_imbalance() -> Column:
    """Return the order imbalance; positive when the ask size is larger, null for an empty book."""
    return F.try_divide(
        F.col("ask_size").cast("bigint") - F.col("bid_size"), _total_quote_size()
    )


def is_complete_quote() -> Column:
    """Check that the quote has a timestamp and the values needed to compute spread and imbalance."""
    required_columns = ("timestamp", "ask_price", "bid_price", "ask_size", "bid_size")
    all_present = reduce(
        operator.and_, (F.col(name).isNotNull() for name in required_columns)
    )
    return all_present & (F.col("ask_price") != 0) & (_total_quote_size() != 0)


def dqi() -> Column:
    """Return the data quality index: the fraction of quotes that are incomplete (0 is best)."""
    return F.try_divide("missing_quotes", "total_quotes")


def bar_completeness_checks() -> dict[str, Column]:
    """Return a predicate per checked bar field that is true when the field is not null, empty or zero."""
    empty_values = {"timestamp": ""} | dict.fromkeys(OHLCV, 0)
    return {
        name: F.col(name).isNotNull() & (F.col(name) != empty_value)
        for name, empty_value in empty_values.items()
    }


def is_valid_bar() -> Column:
    """Check that the bar has a symbol and passes all completeness checks. Negative values are allowed."""
    return reduce(
        operator.and_, bar_completeness_checks().values(), F.col("symbol").isNotNull()
    )


def traded_value() -> Column:
    """Return close price times volume, the bar's contribution to the VWAP numerator."""
    return F.col("close_price") * F.col("volume")


def vwap() -> Column:
    """Return the volume-weighted average close price; null if the total volume is zero."""
    return F.try_divide("price_volume_sum", "total_volume")


def percentage_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    value, base = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (value, base)
    )
    return F.try_divide(value - base, base) * 100


def volume_axis_max() -> Column:
    """Return the upper limit of a chart's volume axis."""
    return F.col("max_volume") * VOLUME_AXIS_RATIO


def random_tag(seed: int = 0) -> Column:
    """Return a uniform tag from 0 to 100, hashed from ``seq`` so it is deterministic across task retries."""
    return F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(MAX_RANDOM_TAG + 1)).cast("int")


def _total_quote_size() -> Column:
    return F.col("ask_size").cast("bigint") + F.col("bid_size")
