"""Watchlist subscriptions that can be updated while the ingest job runs.

Changes are Parquet rows in a folder: each replaces the symbols of list ``list_id`` starting at ``from_seq``.
Each step first snapshots new changes into a job-owned table under its step number, then filters messages
using only that table. A retried step therefore sees the same changes as its first attempt, even if more
have arrived since. A change that arrives after its ``from_seq`` has passed takes effect from the next step.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.subscriptions import (
    build_subscription_periods,
    with_list_counts,
)
from marketlens.schemas import RECEIVED_AT, SEQ, WATCHLIST_CHANGE
from marketlens.session import cached
from marketlens.sources import files
from marketlens.sources.live import LiveTable
from marketlens.streaming.ordered import Step

_DECISION_FIELDS = (
    SEQ
    | {"kind": "string", "symbol": "string", "timestamp": "string", "lists": "bigint"}
    | RECEIVED_AT
)


class LiveSubscriptions:
    """Tracks watchlist changes at ``changes_path`` and stores each message's filter decision under ``folder``."""

    def __init__(self, spark: SparkSession, changes_path: str, folder: str):
        self.spark = spark
        self.changes_path = changes_path
        self._taken = LiveTable(spark, f"{folder}/changes", WATCHLIST_CHANGE)
        self._decisions = LiveTable(
            spark, f"{folder}/decisions", _DECISION_FIELDS | {"value": "binary"}
        )

    def submit(self, changes: DataFrame) -> None:
        """Submit watchlist changes atomically, so the job never sees a partial write."""
        target_path = f"{self.changes_path}/{uuid.uuid4().hex}"
        changes.select(*WATCHLIST_CHANGE).write.parquet(
            staging_path := files.make_staging_path(target_path)
        )
        files.commit_staged_path(self.spark, staging_path, target_path)

    def decisions(self) -> DataFrame:
        """Return every message with the number of watchlists subscribed to it in ``lists``."""
        return self._decisions.read().drop("value")

    def held_back(self) -> DataFrame:
        """Return messages that matched no watchlist, with the ``value`` that would have been published."""
        return self._decisions.read().filter(F.col("lists") == 0).drop("lists")

    @contextmanager
    def admitting(self, messages: DataFrame, step: Step) -> Iterator[DataFrame]:
        """Record decisions for a step's routed messages and yield the subscribed ones for use within the block."""
        submitted = files.read_table(
            self.spark, self.changes_path, WATCHLIST_CHANGE, **files.NESTED
        )
        self._taken.append(submitted.subtract(self._taken.read()), step.number)
        has_ended = F.coalesce(F.col("until_seq") <= step.cut.first_seq, F.lit(False))
        periods = build_subscription_periods(self._taken.read())
        active_periods = periods.filter(
            (F.col("from_seq") <= step.cut.last_seq) & ~has_ended
        )
        with cached(with_list_counts(messages, active_periods)) as counted_df:
            is_subscribed = F.col("lists") > 0
            self._decisions.append(
                counted_df.withColumn("value", F.when(~is_subscribed, F.col("value"))),
                step.number,
            )
            yield counted_df.filter(is_subscribed)
