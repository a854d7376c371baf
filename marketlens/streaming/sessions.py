"""Incremental sessionization of quote activity that supports arbitrarily late data.

A streaming ``session_window`` must either drop late rows or rewrite every session after every
batch, and it shuffles all raw rows for a symbol to one task. Instead, each batch is pre-aggregated
into one partial session per symbol and gap-sized time bucket. Only those partial sessions, and the
stored sessions that may be within the gap of them, are merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import SECOND, time_bucket_index
from marketlens.operators.payloads import decode_quotes
from marketlens.operators.quotes import named, quality_counts
from marketlens.session import cached
from marketlens.sources.live import BATCH, MergeSpec, UpsertTable
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_writers
from marketlens.streaming.ordered import ensure_numbering_unit, follow_in_any_order

_COUNT_FIELDS = {"total_quotes": "bigint", "missing_quotes": "bigint"}
_SESSION_FIELDS = {
    "symbol": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
} | _COUNT_FIELDS


class QuoteSessions:
    """Maintains quote sessions per symbol. A session ends when no quote arrives for more than ``gap_seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 60,
        name: str | None = None,
    ):
        self.folder = folder
        self.gap = gap_seconds * SECOND
        # Sessions only grow, so the latest version spans all those it replaced and has the highest counts.
        self.table = UpsertTable(
            spark, f"{folder}/sessions", _SESSION_FIELDS, self._merge("max"), name
        )

    def start(self, quotes: Topic | DataFrame, options: RunOptions = FOLLOW) -> Job:
        """Consume a quote topic in bounded steps, or a stream of decoded quotes. Quotes may arrive in any order."""
        spark = self.table.spark
        checkpoint = f"{self.folder}/checkpoint"
        if not isinstance(quotes, DataFrame):
            return follow_in_any_order(
                spark, quotes, decode_quotes, self._process, checkpoint, options
            )
        ensure_numbering_unit(spark, checkpoint, "batches")
        return start_writers(
            {"batches": quotes.writeStream.foreachBatch(self._process)},
            checkpoint,
            options,
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = (
            named(batch_df)
            .groupBy("symbol", time_bucket_index("received_at", self.gap))
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                *quality_counts(),
                F.lit(batch_id).alias(BATCH),
            )
        )
        with cached(partial_sessions_df):
            earliest_micros = (
                partial_sessions_df.agg(F.min(F.unix_micros("first_at"))).first()[0]
                or 0
            )
            is_merge_candidate = F.col("last_at") >= F.timestamp_micros(
                F.lit(earliest_micros - self.gap)
            )
            existing_df = self.table.merge(
                self.table.read_with_batch(batch_id).filter(is_merge_candidate)
            )
            merged_df = self._merge("sum")(
                existing_df.union(partial_sessions_df.select(*existing_df.columns))
            )
            self.table.upsert(merged_df.filter(F.col(BATCH) == batch_id), batch_id)

    def _merge(self, count_agg: str) -> MergeSpec:
        """Build a spec that merges sessions within the gap of each other, aggregating counts with ``count_agg``."""
        gap_expr = f"concat(string(unix_micros(last_at) - unix_micros(first_at) + {self.gap}), ' microseconds')"
        aggs = {"first_at": "min", "last_at": "max", BATCH: "max"} | dict.fromkeys(
            _COUNT_FIELDS, count_agg
        )
        return MergeSpec(
            ["symbol", f"session_window(first_at, {gap_expr})"],
            lambda name: f"{aggs[name]}({name})",
        )
