"""Streaming quote deduplication with no limit on how late duplicates can arrive.

Duplicates share a timestamp, so they fall in the same event-time hour. The output table is partitioned
by that hour and serves as the deduplication state: each micro-batch is checked only against the partitions
it touches, where file statistics skip data outside its minute range. Each partition's folders are compacted
as they accumulate, so a batch opens few of them. Operator state would have to hold every quote ever seen.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import HOUR, MINUTE, event_time, time_bucket_index
from marketlens.operators.columns import with_column_evaluated_once
from marketlens.operators.payloads import decode_quotes
from marketlens.schemas import QUOTE, RECEIVED_AT, SEQ
from marketlens.session import cached
from marketlens.sources import files
from marketlens.sources.committed import (
    TransactionalTable,
    TableVersion,
    partition_value,
)
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions
from marketlens.streaming.ordered import follow_in_order, start_in_order

_DEDUPLICATED_FIELDS = (
    SEQ | QUOTE | RECEIVED_AT | {"minute": "bigint", "hour": "bigint"}
)
_LAST_STEP = "last_step"


class QuoteDeduplicator:
    """Deduplicate quotes on all quote fields, keeping the first to arrive.

    A quote without a symbol or an event time cannot be identified and is always kept. Folders are compacted
    ``fan_in`` at a time; ``table.unused_folders`` lists the replaced ones, which are retained for readers.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 16):
        if fan_in < 2:
            raise ValueError("A merge takes at least two folders.")
        self.folder, self.fan_in = folder, fan_in
        self.table = TransactionalTable(
            spark, f"{folder}/passed", _DEDUPLICATED_FIELDS, "hour"
        )

    def start(self, quotes: Topic | DataFrame, options: RunOptions = FOLLOW) -> Job:
        """Consume a quote topic or a stream of decoded quotes. Fails if the table has commits but no checkpoint."""
        checkpoint = f"{self.folder}/checkpoint"
        if (
            not files.exists(self.table.spark, checkpoint)
            and self.table.version().commits
        ):
            raise ValueError(
                f"{self.table.path} holds rows that {checkpoint} knows nothing of."
            )
        if isinstance(quotes, DataFrame):
            return start_in_order(quotes, self._process, checkpoint, options)
        return follow_in_order(
            self.table.spark, quotes, decode_quotes, self._process, checkpoint, options
        )

    def read(self) -> DataFrame:
        """Return the deduplicated quotes."""
        return self.table.read().drop("minute", "hour", "folder")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.table.version()
        if batch_id > version.notes.get(_LAST_STEP, -1):
            added_folders = self._write_new(_deduplicate_quotes(batch_df), version)
            self.table.commit(
                version, dict.fromkeys(added_folders, 0), notes={_LAST_STEP: batch_id}
            )
        self.table.merge_tiers(_cluster_by_time, self.fan_in)

    def _write_new(self, deduped_df: DataFrame, version: TableVersion) -> list[str]:
        if not version.folders:
            return self.table.write(_cluster_by_time(deduped_df))
        with cached(deduped_df):
            # Collects only one row per hour, i.e. per folder that this batch may write.
            hourly_bounds = (
                deduped_df.groupBy("hour")
                .agg(F.min("minute"), F.max("minute"))
                .collect()
            )
            folders = version.folders_of(str(row.hour) for row in hourly_bounds)
            existing_hours = set(map(partition_value, folders))
            minute_ranges = [
                (first, last)
                for hour, first, last in hourly_bounds
                if str(hour) in existing_hours
            ]
            existing_df = self.table.read(folders).filter(
                _in_minute_ranges(minute_ranges)
            )
            join_conditions = [
                deduped_df["minute"] == existing_df["minute"],
                *(deduped_df[c].eqNullSafe(existing_df[c]) for c in QUOTE),
            ]
            return self.table.write(
                _cluster_by_time(
                    deduped_df.join(existing_df, join_conditions, "left_anti")
                )
            )


def _in_minute_ranges(ranges: list[tuple[int, int]]) -> Column:
    """Check whether ``minute`` is in any inclusive range. Recursive halving keeps the expression tree shallow."""
    if len(ranges) < 2:
        return F.col("minute").between(*ranges[0]) if ranges else F.lit(False)
    return _in_minute_ranges(ranges[::2]) | _in_minute_ranges(ranges[1::2])


def _cluster_by_time(rows: DataFrame) -> DataFrame:
    """Rebalance by hour to limit file counts even for large hours, and sort so each row group spans few minutes."""
    return rows.hint("rebalance", "hour").sortWithinPartitions("hour", "minute")


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep each quote's first occurrence and add its minute and hour (null if the quote cannot be identified)."""
    quote_time = F.when(F.col("symbol").isNotNull(), event_time())
    unidentifiable_quote_key = F.when(F.col("hour").isNull(), F.col("seq"))
    return (
        with_column_evaluated_once(quotes, "time", quote_time)
        .withColumns(
            {
                "minute": time_bucket_index("time", MINUTE),
                "hour": time_bucket_index("time", HOUR),
            }
        )
        .groupBy(*QUOTE, "minute", "hour", unidentifiable_quote_key)
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received_at", "seq").alias("received_at"),
        )
        .select(*_DEDUPLICATED_FIELDS)
    )
