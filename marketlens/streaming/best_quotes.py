"""Maintain each symbol's consolidated best bid and offer from the quote stream."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.order_book import (
    BLOCK_QUOTES,
    TOP_OF_BOOK_FIELDS,
    OFFER_FIELDS,
    OFFER_KEY,
    consolidating,
)
from marketlens.operators.payloads import decode_quotes
from marketlens.sources.live import LiveTable, UpsertTable, latest_by
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions
from marketlens.streaming.ordered import follow_in_order, start_in_order


class BestBidOffer:
    """A live ``table`` of each symbol's best bid and offer, spread and imbalance after each quote.

    Per-exchange ``offers`` persist across steps and restarts; each step upserts only those it
    replaces. See ``order_book`` for when an offer is considered active.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_age_seconds: float = 10,
        name: str | None = None,
        block_quotes: int = BLOCK_QUOTES,
    ):
        self.spark = spark
        self.folder = folder
        self.max_age_seconds = max_age_seconds
        self.block_quotes = block_quotes
        self.table = LiveTable(spark, f"{folder}/market", TOP_OF_BOOK_FIELDS, name=name)
        self.offers = UpsertTable(
            spark, f"{folder}/offers", OFFER_FIELDS, latest_by(*OFFER_KEY)
        )

    def start(self, quotes: Topic | DataFrame, options: RunOptions = FOLLOW) -> Job:
        """Consume a raw or processed quote topic, or a stream of decoded quotes, in arrival order."""
        checkpoint = f"{self.folder}/checkpoint"
        if isinstance(quotes, DataFrame):
            return start_in_order(quotes, self._process, checkpoint, options)
        return follow_in_order(
            self.spark, quotes, decode_quotes, self._process, checkpoint, options
        )

    def _process(self, quotes_df: DataFrame, step: int) -> None:
        previous_offers_df = self.offers.read(before=step)
        with consolidating(
            quotes_df, previous_offers_df, self.max_age_seconds, self.block_quotes
        ) as (top_of_book_df, updated_offers_df):
            self.table.append(top_of_book_df, step)
            self.offers.upsert(updated_offers_df, step)
