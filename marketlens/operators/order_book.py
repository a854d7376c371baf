"""Compute each symbol's consolidated best bid and offer across exchanges after every quote.

A quote side with an exchange code, price and size replaces that exchange's *offer* on that side. An offer is
active while its price and size are positive and it is not stale relative to the current quote. Receive
timestamps are not necessarily monotonic, so an offer that is stale for one quote may be active for the next.

Each symbol's quotes are partitioned into blocks of bounded size. Each block is initialized with opening
offers derived from the closing offers of earlier blocks, then processed independently. This distributes
high-volume symbols across tasks and avoids a range join between quotes and offers.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import SECOND
from marketlens.operators.columns import union_all
from marketlens.operators.quotes import enrich, named
from marketlens.operators.running import with_position
from marketlens.schemas import QUOTE_MEASURES, RECEIVED_AT, SEQ, ddl
from marketlens.session import cached
from marketlens.shipping import shipped

OFFER_KEY = ("symbol", "side", "exchange_code")
OFFER_FIELDS = (
    dict.fromkeys(OFFER_KEY, "string")
    | SEQ
    | {"price": "double", "size": "int"}
    | RECEIVED_AT
)
BEST_BID_OFFER_FIELDS = {
    "best_bid": "double",
    "best_bid_size": "bigint",
    "best_ask": "double",
    "best_ask_size": "bigint",
}
TOP_OF_BOOK_FIELDS = SEQ | {"symbol": "string"} | BEST_BID_OFFER_FIELDS | QUOTE_MEASURES
BLOCK_QUOTES = 2**18
# Higher prices are better for bids; lower prices are better for asks.
_SIDE_SIGNS = {"bid": 1, "ask": -1}
_SIDE_COLUMNS = ("exchange_code", "price", "size")
_BID_ASK_FIELDS = {
    "bid_price": "double",
    "bid_size": "bigint",
    "ask_price": "double",
    "ask_size": "bigint",
}


@contextmanager
def consolidating(
    quotes: DataFrame,
    offers: DataFrame,
    max_age_seconds: float = 10,
    block_quotes: int = BLOCK_QUOTES,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``TOP_OF_BOOK_FIELDS`` after each quote that has a symbol, and the latest offers from those quotes.

    ``offers`` is the state before the first quote, with one row per symbol, side and exchange.
    Use both results inside the ``with`` block, while their inputs are cached.
    """

    def process_block(block: pa.Table) -> pa.Table:
        return _compute_best_prices(block, round(max_age_seconds * SECOND))

    numbered = with_position(named(quotes), ["symbol"]).withColumn(
        "block", F.floor(F.col("position") / block_quotes)
    )
    side_cols = [f"{side}_{field}" for side in _SIDE_SIGNS for field in _SIDE_COLUMNS]
    with (
        cached(
            numbered.select("symbol", "block", "seq", "received_at", *side_cols)
        ) as quote_blocks,
        cached(
            _get_latest_offers(_explode_offers(quote_blocks), "block")
        ) as closing_offers,
    ):
        combined = union_all(
            [
                quote_blocks.withColumn("is_quote", F.lit(True)),
                _get_opening_offers(quote_blocks, closing_offers, offers),
            ]
        )
        with_micros = combined.withColumn("received_at", F.unix_micros("received_at"))
        best_prices = with_micros.groupBy("symbol", "block").applyInArrow(
            process_block, ddl(SEQ | {"symbol": "string"} | _BID_ASK_FIELDS)
        )
        yield enrich(best_prices).withColumnsRenamed(
            dict(zip(_BID_ASK_FIELDS, BEST_BID_OFFER_FIELDS))
        ), _get_latest_offers(closing_offers)


def _explode_offers(quotes: DataFrame) -> DataFrame:
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            *(F.col(f"{side}_{field}").alias(field) for field in _SIDE_COLUMNS),
        )
        for side in _SIDE_SIGNS
    ]
    return quotes.select(
        "symbol", "block", "seq", "received_at", F.inline(F.array(*sides))
    ).dropna(subset=_SIDE_COLUMNS)


def _get_latest_offers(offers: DataFrame, *extra_keys: str) -> DataFrame:
    latest_values = (
        F.max_by(name, "seq").alias(name) for name in ("price", "size", "received_at")
    )
    return offers.groupBy(*OFFER_KEY, *extra_keys).agg(
        F.max("seq").alias("seq"), *latest_values
    )


def _get_opening_offers(
    quote_blocks: DataFrame, closing_offers: DataFrame, initial_offers: DataFrame
) -> DataFrame:
    """Return the latest offers as of the start of each block, as one-sided quotes."""
    last_blocks = quote_blocks.groupBy("symbol").agg(F.max("block").alias("last_block"))
    offers = closing_offers.unionByName(
        initial_offers.withColumn("block", F.lit(-1))
    ).join(last_blocks, "symbol")
    valid_until = F.coalesce(
        F.lead("block").over(Window.partitionBy(*OFFER_KEY).orderBy("block")),
        "last_block",
    )
    carryover_offers = offers.withColumn("until", valid_until).filter(
        F.col("block") < F.col("until")
    )
    side_cols = (
        F.when(F.col("side") == side, F.col(field)).alias(f"{side}_{field}")
        for side in _SIDE_SIGNS
        for field in _SIDE_COLUMNS
    )
    block = F.explode(F.sequence(F.col("block") + 1, "until")).alias("block")
    return carryover_offers.select("symbol", block, "seq", "received_at", *side_cols)


@shipped
def _compute_best_prices(block: pa.Table, max_age: int) -> pa.Table:
    """Compute the best bid and ask prices and their total sizes after each quote in a block."""
    block = block.sort_by("seq")
    received_at = np.asarray(block["received_at"])
    row_indices = np.arange(len(block))
    top_of_book = {"seq": block["seq"], "symbol": block["symbol"]}
    for side, sign in _SIDE_SIGNS.items():
        codes, prices, sizes = (
            block[f"{side}_{field}"].combine_chunks() for field in _SIDE_COLUMNS
        )
        is_offer = np.logical_and.reduce(
            [np.asarray(column.is_valid()) for column in (codes, prices, sizes)]
        )
        exchanges = np.asarray(codes.dictionary_encode().indices.fill_null(-1))
        prices, sizes = np.asarray(prices.fill_null(0)), np.asarray(sizes.fill_null(0))
        best_signed_price = np.full(len(block), -np.inf)
        total_size = np.zeros(len(block), np.int64)
        for exchange in np.unique(exchanges[is_offer]):
            latest_idx = np.maximum.accumulate(
                np.where(is_offer & (exchanges == exchange), row_indices, -1)
            )
            is_active = (
                (latest_idx >= 0)
                & (prices[latest_idx] > 0)
                & (sizes[latest_idx] > 0)
                & (received_at - received_at[latest_idx] <= max_age)
            )
            signed_price = np.where(is_active, sign * prices[latest_idx], -np.inf)
            total_size = np.where(
                signed_price > best_signed_price, 0, total_size
            ) + np.where(
                is_active & (signed_price >= best_signed_price), sizes[latest_idx], 0
            )
            best_signed_price = np.maximum(best_signed_price, signed_price)
        top_of_book[f"{side}_price"] = pa.array(
            sign * best_signed_price, mask=total_size == 0
        )
        top_of_book[f"{side}_size"] = pa.array(total_size, mask=total_size == 0)
    return pa.table(top_of_book).filter(block["is_quote"])
