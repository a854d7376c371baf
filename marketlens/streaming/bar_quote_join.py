"""Join each bar to the quotes in its minute, allowing any amount of lag between the two streams.

A stream-stream join would require a watermark, which drops late rows, and would produce a row for every
matching bar-quote pair. Instead, both sides are stored in tables partitioned by event-time hour.
Each batch recomputes only its new bars and the bars affected by its new quotes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import HOUR, MINUTE, time_bucket_index, add_micros
from marketlens.operators.bars import valid_bars
from marketlens.operators.columns import union_all
from marketlens.operators.cross_market import aggregate_quotes_per_bar
from marketlens.operators.joins import join_lookup
from marketlens.operators.payloads import decode_bars, decode_quotes
from marketlens.operators.quotes import get_complete_quotes, parse_event_time
from marketlens.schemas import QUOTE_MEASURES, SEQ
from marketlens.session import materialize, side_by_side
from marketlens.sources.files import create_empty_df
from marketlens.sources.live import LiveTable, UpsertTable, latest_by
from marketlens.sources.topics import FileBackedSource, Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_foreach_batch
from marketlens.streaming.ordered import ensure_numbering_unit, follow_multiple_sources

_EVENT_FIELDS = SEQ | {
    "symbol": "string",
    "event_time": "timestamp",
    "minute": "bigint",
    "hour": "bigint",
}
_JOINED_FIELDS = SEQ | {
    "symbol": "string",
    "bar_start": "timestamp",
    "quotes": "bigint",
    "mean_spread": "double",
    "mean_imbalance": "double",
}


class BarQuoteJoin:
    """A live table with one row per valid bar that has an event time."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"
        self.table = UpsertTable(
            spark, f"{folder}/joined", _JOINED_FIELDS, latest_by("seq"), name
        )
        self._bars = LiveTable(spark, f"{folder}/bars", _EVENT_FIELDS, "hour")
        self._quotes = LiveTable(
            spark, f"{folder}/quotes", _EVENT_FIELDS | QUOTE_MEASURES, "hour"
        )

    def start(
        self, bars: DataFrame, quotes: DataFrame, options: RunOptions = FOLLOW
    ) -> Job:
        """Consume streams of decoded bars and quotes in micro-batches."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._process(
                batch_df.filter("is_bar"), batch_df.filter(F.isnull("is_bar")), batch_id
            )

        ensure_numbering_unit(self.spark, self.checkpoint, "batches")
        events_df = union_all(
            [
                _to_bar_events(bars).withColumn("is_bar", F.lit(True)),
                _to_quote_events(quotes),
            ]
        )
        return start_foreach_batch(events_df, process_batch, self.checkpoint, options)

    def follow(self, bars: Topic, quotes: Topic, options: RunOptions = FOLLOW) -> Job:
        """Consume a bar topic and a quote topic. If both are file-backed, each step reads its own range.

        In a backlog, quotes are processed first so that each bar is written once, with all of its quotes.
        """
        topics = {"quotes": quotes, "bars": bars}
        if not all(isinstance(topic, FileBackedSource) for topic in topics.values()):
            streams = {
                side: options.follow(
                    self.spark, topics[side], f"{self.checkpoint}/{side}"
                )
                for side in topics
            }
            return self.start(
                decode_bars(streams["bars"]), decode_quotes(streams["quotes"]), options
            )

        def process_step(side: str, messages_df: DataFrame, step: int) -> None:
            if side == "bars":
                self._process(
                    _to_bar_events(decode_bars(messages_df)),
                    create_empty_df(self.spark, self._quotes.fields),
                    step,
                )
            else:
                self._process(
                    create_empty_df(self.spark, self._bars.fields),
                    _to_quote_events(decode_quotes(messages_df)),
                    step,
                )

        return follow_multiple_sources(
            self.spark, topics, process_step, self.checkpoint, options
        )

    def _process(self, bars: DataFrame, quotes: DataFrame, batch_id: int) -> None:
        """Write new rows and read them back for the join, so they are decoded once without being cached."""

        def append_and_read_back(table: LiveTable, df: DataFrame) -> DataFrame:
            table.append(df.hint("rebalance", "hour"), batch_id)
            return table.newest_rows()

        appended_dfs = side_by_side(
            self.spark,
            lambda: append_and_read_back(self._bars, bars),
            lambda: append_and_read_back(self._quotes, quotes),
        )
        self.table.upsert(self._changed(*appended_dfs, batch_id), batch_id)

    def _changed(self, bars: DataFrame, quotes: DataFrame, batch_id: int) -> DataFrame:
        """Return joined rows for the new bars and for stored bars affected by the new quotes."""
        # A bar that is not aligned to a minute boundary overlaps the next minute.
        bars = union_all(
            [bars, *_read_adjacent_minutes(self._bars, batch_id, quotes, -MINUTE)]
        )
        if not bars.inputFiles():
            return create_empty_df(self.spark, _JOINED_FIELDS)
        return aggregate_quotes_per_bar(
            bars,
            union_all(
                [quotes, *_read_adjacent_minutes(self._quotes, batch_id, bars, MINUTE)]
            ),
        )


def _to_bar_events(bars: DataFrame) -> DataFrame:
    return (
        parse_event_time(valid_bars(bars))
        .withColumns(_time_bucket_columns(F.col("event_time")))
        .select(*_EVENT_FIELDS)
    )


def _to_quote_events(quotes: DataFrame) -> DataFrame:
    return (
        parse_event_time(get_complete_quotes(quotes))
        .withColumns(_time_bucket_columns(F.col("event_time")))
        .select(*_EVENT_FIELDS, *QUOTE_MEASURES)
    )


def _time_bucket_columns(time_col: Column) -> dict[str, Column]:
    return {
        "minute": time_bucket_index(time_col, MINUTE),
        "hour": time_bucket_index(time_col, HOUR),
    }


def _read_adjacent_minutes(
    table: LiveTable, batch_id: int, events_df: DataFrame, offset_micros: int
) -> list[DataFrame]:
    """Read rows from earlier batches that match ``events_df`` on symbol and minute.

    Each event matches both its own minute and the minute ``offset_micros`` away. Return an empty list
    if those hour partitions have no earlier data.
    """
    if batch_id == 0 or not events_df.inputFiles():
        return []
    lookup_times = F.explode(
        F.array("event_time", add_micros("event_time", offset_micros))
    )
    join_keys_df = events_df.select("symbol", lookup_times.alias("time")).withColumns(
        _time_bucket_columns(F.col("time"))
    )
    stored_df = table.earlier_rows(batch_id, like=join_keys_df)
    if not stored_df.inputFiles():
        return []
    join_keys_df = materialize(join_keys_df.drop("time").distinct())
    # Within an hour partition, file statistics let Spark skip batches that end before the earliest lookup minute.
    candidates_df = stored_df.filter(
        F.col("minute") >= join_keys_df.agg(F.min("minute")).first()[0]
    )
    return [join_lookup(candidates_df, join_keys_df, join_keys_df.columns, "left_semi")]
