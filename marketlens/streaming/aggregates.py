"""Live tables that store the current result for each key of a streaming aggregation.

Rows are pre-aggregated before the shuffle, so hot keys do not cause skew. Results are independent of
batch order and size. A table must use one of two modes for its entire lifetime:

start   Process any stream in micro-batches. Per-symbol aggregates use Spark's state store.
follow  Process a topic in bounded steps, each reading its own range. The table itself is the state, so
        readers see progress through a large backlog, and a crash only requires rerunning one step.

Time windows would grow the state without bound, so they are stateless; see ``WindowedAggregate``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import market
from marketlens.functions.clock import HOUR, time_bucket_index
from marketlens.operators import bars, log_records, quotes
from marketlens.operators.columns import summed_count
from marketlens.schemas import QUOTE, QUOTE_MEASURES, Fields
from marketlens.session import cached
from marketlens.sources.live import LiveTable, UpsertTable, latest_by
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_writers
from marketlens.streaming.ordered import ensure_numbering_unit, follow_in_any_order

Decoder = Callable[[DataFrame], DataFrame]

_SYMBOL_FIELDS = {"symbol": "string"}
_WINDOW = {"window_start": "timestamp"}
_COUNT_FIELDS = {"total_quotes": "bigint", "missing_quotes": "bigint"}


@dataclass(frozen=True)
class LiveAggregate:
    """An aggregation with its key and value columns. Each batch upserts only the changed rows.

    ``combine`` merges a key's partial aggregates into the aggregate over all of their input rows.
    ``shown`` transforms the stored rows on read.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    combine: Callable[[GroupedData], DataFrame]
    key: Fields
    values: Fields
    shown: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        stream_df: DataFrame,
        folder: str,
        options: RunOptions = FOLLOW,
        name: str | None = None,
    ) -> Job:
        """Update the table under ``folder`` from a stream, registering it in the catalog if ``name`` is set."""
        ensure_numbering_unit(stream_df.sparkSession, f"{folder}/checkpoint", "batches")
        table = self._table(stream_df.sparkSession, folder, name)

        def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_batch():
                # This batch is already committed, but it must be evaluated for Spark to update its state store.
                changes_df.write.format("noop").mode("append").save()
            table.upsert(changes_df, batch_id)

        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )
        return start_writers({"aggregate": writer}, f"{folder}/checkpoint", options)

    def follow(
        self,
        spark: SparkSession,
        topic: Topic,
        decode: Decoder,
        folder: str,
        options: RunOptions = FOLLOW,
        name: str | None = None,
    ) -> Job:
        """Update the table from a topic, merging each step into the stored aggregates of the affected keys."""
        table = self._table(spark, folder, name)

        def process_step(df: DataFrame, step: int) -> None:
            with cached(self.aggregate(df).select(*table.fields)) as updates_df:
                previous_df = table.read(before=step)
                affected_df = (
                    previous_df.join(updates_df, list(self.key), "left_semi")
                    if self.key
                    else previous_df
                )
                table.upsert(
                    self.combine(
                        affected_df.unionByName(updates_df).groupBy(*self.key)
                    ),
                    step,
                )

        return follow_in_any_order(
            spark, topic, decode, process_step, f"{folder}/checkpoint", options
        )

    def versions(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return stored row versions with the ``batch_id`` or step that wrote them. Compaction prunes older ones."""
        return self._table(spark, folder).read_with_batch()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the current rows of the table under ``folder``."""
        return self.shown(self._table(spark, folder).read())

    def _table(
        self, spark: SparkSession, folder: str, name: str | None = None
    ) -> UpsertTable:
        return UpsertTable(
            spark, f"{folder}/table", self.key | self.values, latest_by(*self.key), name
        )


@dataclass(frozen=True)
class WindowedAggregate:
    """An aggregation over time windows that never close, so rows arriving days late are still included.

    Each batch appends its ``partial`` aggregates, partitioned by hour, without reading earlier batches.
    ``merge`` combines the partial aggregates on read.
    """

    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    stored: Fields

    def start(
        self, stream_df: DataFrame, folder: str, options: RunOptions = FOLLOW
    ) -> Job:
        """Update the table under ``folder`` from a stream."""
        ensure_numbering_unit(stream_df.sparkSession, f"{folder}/checkpoint", "batches")
        writer = stream_df.writeStream.foreachBatch(
            self._appender(stream_df.sparkSession, folder)
        )
        return start_writers({"windows": writer}, f"{folder}/checkpoint", options)

    def follow(
        self,
        spark: SparkSession,
        topic: Topic,
        decode: Decoder,
        folder: str,
        options: RunOptions = FOLLOW,
    ) -> Job:
        """Update the table from a topic, one step at a time."""
        return follow_in_any_order(
            spark,
            topic,
            decode,
            self._appender(spark, folder),
            f"{folder}/checkpoint",
            options,
        )

    def read(
        self, spark: SparkSession, folder: str, since: datetime | None = None
    ) -> DataFrame:
        """Return current results for all windows, or for those from ``since`` onward, pruning earlier partitions."""
        df = self._table(spark, folder).read()
        if since:
            df = df.filter(
                (F.col("hour") >= time_bucket_index(F.lit(since), HOUR))
                & (F.col("window_start") >= since)
            )
        return self.merge(df)

    def _appender(
        self, spark: SparkSession, folder: str
    ) -> Callable[[DataFrame, int], None]:
        table = self._table(spark, folder)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            partials_df = self.partial(batch_df).withColumn(
                "hour", time_bucket_index("window_start", HOUR)
            )
            table.append(partials_df.hint("rebalance", "hour"), batch_id)

        return append_batch

    def _table(self, spark: SparkSession, folder: str) -> LiveTable:
        return LiveTable(
            spark, f"{folder}/table", _WINDOW | self.stored | {"hour": "bigint"}, "hour"
        )


def overall_quality() -> LiveAggregate:
    """Build a single-row aggregate of total and incomplete quote counts and their DQI. The counts never reset."""

    def aggregate_quality(partials: DataFrame | GroupedData) -> DataFrame:
        return partials.agg(*map(summed_count, _COUNT_FIELDS)).withColumn(
            "dqi", market.dqi()
        )

    return LiveAggregate(
        quotes.quality,
        aggregate_quality,
        {},
        _COUNT_FIELDS | {"dqi": "double"},
        aggregate_quality,
    )


def symbol_state() -> LiveAggregate:
    """Build a bar aggregate of each symbol's first sequence number, valid bar count and maximum valid volume."""
    value_fields = {
        "first_seq": "bigint",
        "valid_bars": "bigint",
        "max_volume": "double",
        "volume_axis_max": "double",
    }

    def combine(partials: GroupedData) -> DataFrame:
        min_max_exprs = (
            F.min("first_seq").alias("first_seq"),
            F.max("max_volume").alias("max_volume"),
        )
        return partials.agg(*min_max_exprs, summed_count("valid_bars")).withColumn(
            "volume_axis_max", market.volume_axis_max()
        )

    return LiveAggregate(bars.symbol_state, combine, _SYMBOL_FIELDS, value_fields)


def symbol_vwap() -> LiveAggregate:
    """Build a bar aggregate of each symbol's VWAP over its full history."""
    sum_fields = {"price_volume_sum": "double", "total_volume": "double"}

    def combine(partials: GroupedData) -> DataFrame:
        return partials.agg(
            *(F.sum(name).alias(name) for name in sum_fields)
        ).withColumn("vwap", market.vwap())

    return LiveAggregate(
        bars.vwap_totals, combine, _SYMBOL_FIELDS, sum_fields | {"vwap": "double"}
    )


def latest_quotes() -> LiveAggregate:
    """Build an aggregate of each symbol's latest complete quote by event time."""
    book_fields = {
        name: QUOTE[name] for name in ("bid_price", "bid_size", "ask_price", "ask_size")
    }

    def combine(candidates: GroupedData) -> DataFrame:
        latest_df = candidates.agg(
            F.max(F.struct("event_time", "seq", *book_fields)).alias("latest")
        )
        return quotes.enrich(latest_df.select("symbol", "latest.*"))

    def aggregate(quotes_df: DataFrame) -> DataFrame:
        return combine(
            quotes.parse_event_time(
                quotes_df.filter(market.is_complete_quote())
            ).groupBy("symbol")
        )

    value_fields = (
        {"seq": "bigint", "event_time": "timestamp"} | book_fields | QUOTE_MEASURES
    )
    return LiveAggregate(aggregate, combine, _SYMBOL_FIELDS, value_fields)


def sliding_quality(
    length: str = "5 minutes", step: str = "1 minute"
) -> WindowedAggregate:
    """Build a quote aggregate of each symbol's DQI and mean spread over sliding arrival-time windows."""

    def compute_partials(quotes_df: DataFrame) -> DataFrame:
        spread_sum = F.sum(quotes.if_complete(market.bid_ask_spread())).alias(
            "spread_sum"
        )
        grouped = quotes_df.groupBy("symbol", F.window("received_at", length, step))
        return grouped.agg(*quotes.quality_counts(), spread_sum).withColumn(
            "window_start", F.col("window.start")
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        complete_count = F.sum(F.col("total_quotes") - F.col("missing_quotes"))
        mean_spread = F.try_divide(F.sum("spread_sum"), complete_count).alias(
            "mean_spread"
        )
        windows_df = partials_df.groupBy("symbol", "window_start").agg(
            *map(summed_count, _COUNT_FIELDS), mean_spread
        )
        return windows_df.select(
            "symbol",
            "window_start",
            *_COUNT_FIELDS,
            market.dqi().alias("dqi"),
            "mean_spread",
        )

    return WindowedAggregate(
        compute_partials,
        merge_partials,
        _SYMBOL_FIELDS | _COUNT_FIELDS | {"spread_sum": "double"},
    )


def alert_digest(seconds: int = 1) -> WindowedAggregate:
    """Build an aggregate that concatenates error and warning records separately for each log-time window."""
    return WindowedAggregate(
        lambda records_df: log_records.windowed_alerts(records_df, seconds),
        log_records.join_alerts,
        {
            "kind": "string",
            "log_time": "timestamp",
            "file": "string",
            "first_line": "bigint",
            "record": "string",
        },
    )
