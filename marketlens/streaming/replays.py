"""Replay ranges of the raw topics into a table for incident investigation."""

import json
from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.market import is_complete_quote
from marketlens.operators import payloads
from marketlens.operators.incidents import find_incidents
from marketlens.operators.running import with_position
from marketlens.schemas import BARS, QUOTES, RECEIVED_AT, SEQ, MessageKind, ddl
from marketlens.session import cached, materialize
from marketlens.sources import files
from marketlens.sources.backlog import Stretch
from marketlens.sources.live import LiveTable
from marketlens.sources.topics import Topic
from marketlens.streaming.job import DEFAULT_STEP_MESSAGES

_BOUND_FIELDS = {
    "from_seq": "bigint",
    "until_seq": "bigint",
    "since": "timestamp",
    "until": "timestamp",
}
_DECODED_FIELDS = {"symbol": "string", "timestamp": "string", "is_complete": "boolean"}
_REPLAYED_FIELDS = (
    {"kind": "string"}
    | SEQ
    | _BOUND_FIELDS
    | {"position": "bigint"}
    | _DECODED_FIELDS
    | {"value": "binary"}
    | RECEIVED_AT
)
_REQUESTED_RANGES_TYPE = f"array<struct<{ddl(dict.fromkeys([*_BOUND_FIELDS, 'taken', 'last_seq'], 'bigint'))}>>"

# Maps each range to its replayed message count and last replayed seq.
_ReplayProgress = dict[Stretch, tuple[int, int | None]]


class IncidentTable:
    """Stores replayed messages with their original bytes, the bounds of their range, and their ``position`` in it.

    Each range is replayed in arrival order, so progress can be derived from the table itself. A repeated
    or interrupted replay resumes from there, regardless of its batch size or the other ranges requested.
    A message in overlapping ranges is stored once per range.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.table = LiveTable(spark, path, _REPLAYED_FIELDS, name=name)

    def investigate(
        self,
        quote_topic: Topic,
        bar_topic: Topic,
        bad_percent: float = 10,
        margin_minutes: int = 1,
        batch_messages: int = DEFAULT_STEP_MESSAGES,
    ) -> DataFrame:
        """Detect incidents across the entire quote topic, replay them from both topics, and return them."""
        quotes_df = payloads.decode_quotes(quote_topic.read(self.spark))
        incidents_df = materialize(
            find_incidents(quotes_df, bad_percent, margin_minutes)
        )
        # Safe to collect: the number of incidents is bounded by the time span covered.
        intervals = incidents_df.select(
            F.unix_micros("incident_start"), F.unix_micros("incident_end")
        ).collect()
        for topic, kind in ((quote_topic, QUOTES), (bar_topic, BARS)):
            self.replay(
                topic,
                kind,
                [Stretch(since=start, until=end) for start, end in intervals],
                batch_messages,
            )
        return incidents_df

    def replay(
        self,
        topic: Topic,
        kind: MessageKind,
        ranges: Sequence[Stretch],
        batch_messages: int = DEFAULT_STEP_MESSAGES,
    ) -> None:
        """Append the messages in ``ranges`` in arrival order, at most ``batch_messages`` at a time."""
        saved_progress = _collect_progress(
            self.table.read().filter(F.col("kind") == kind.name)
        )
        progress = {bounds: saved_progress.get(bounds, (0, None)) for bounds in ranges}
        backlog = topic.seek(
            self.spark,
            [
                _get_remaining_range(bounds, last_seq)
                for bounds, (_, last_seq) in progress.items()
            ],
        )
        for batch_slice in backlog.cuts(batch_messages):
            candidates = {
                bounds: state
                for bounds, state in progress.items()
                if backlog.may_hold(batch_slice, bounds)
            }
            decoded_df = payloads.decode(
                files.spread(backlog.rows(batch_slice), "seq"), kind.fields
            ).withColumns(
                {
                    "kind": F.lit(kind.name),
                    "is_complete": (
                        is_complete_quote() if kind is QUOTES else _unknown()
                    ),
                }
            )
            with cached(_explode_by_range(decoded_df, candidates)) as messages_df:
                numbered_df = with_position(messages_df, list(_BOUND_FIELDS))
                self.table.append(
                    numbered_df.withColumn("position", F.expr("position + taken")),
                    self.table.next_batch(),
                )
                for bounds, (count, last_seq) in _collect_progress(messages_df).items():
                    progress[bounds] = (progress[bounds][0] + count, last_seq)


def _unknown() -> Column:
    return F.lit(None).cast("boolean")


def _get_remaining_range(bounds: Stretch, last_seq: int | None) -> Stretch:
    return bounds if last_seq is None else Stretch(last_seq + 1, *astuple(bounds)[1:])


def _collect_progress(messages_df: DataFrame) -> _ReplayProgress:
    by_range = messages_df.groupBy(
        "from_seq", "until_seq", F.unix_micros("since"), F.unix_micros("until")
    )
    return {
        Stretch(*row[:4]): row[4:]
        for row in by_range.agg(F.count("*"), F.max("seq")).collect()
    }


def _explode_by_range(messages_df: DataFrame, progress: _ReplayProgress) -> DataFrame:
    """Return one row per message and matching range, skipping messages already replayed for that range."""
    ranges = [
        asdict(bounds) | {"taken": count, "last_seq": last_seq}
        for bounds, (count, last_seq) in progress.items()
    ]
    seq = F.col("seq")
    received_micros = F.unix_micros("received_at")

    def in_range(bounds: Column) -> Column:
        lower_bound_checks = (
            seq >= bounds["from_seq"],
            received_micros >= bounds["since"],
            seq > bounds["last_seq"],
        )
        # Comparing against an unset bound yields null, which least() ignores.
        return F.least(
            F.lit(True),
            *lower_bound_checks,
            seq < bounds["until_seq"],
            received_micros < bounds["until"],
        )

    exploded_df = messages_df.select(
        "*",
        F.inline(
            F.filter(
                F.from_json(F.lit(json.dumps(ranges)), _REQUESTED_RANGES_TYPE), in_range
            )
        ),
    )
    time_bounds = {name: F.timestamp_micros(name) for name in ("since", "until")}
    return exploded_df.withColumns(time_bounds).select(
        *(name for name in _REPLAYED_FIELDS if name != "position"), "taken"
    )
