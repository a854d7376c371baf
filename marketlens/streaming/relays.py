"""The second pipeline stage: relays a raw topic to the archive and the processed topic.

Nothing is validated, deduplicated or dropped as late. A payload that cannot be decoded is forwarded
as ``{}``, so that the dashboard counts it against data quality. Each sink processes its backlog
independently, in ``seq`` order and in steps of at most ``RunOptions.step_messages``. A large step
that both sinks process concurrently is decoded only once.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlens.functions import market
from marketlens.operators import payloads
from marketlens.operators.quotes import enrich
from marketlens.schemas import BARS, QUOTES, MessageKind
from marketlens.sources.archive import SymbolArchive
from marketlens.sources.backlog import Stretch
from marketlens.sources.topics import FileBackedSource, Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_writers
from marketlens.streaming.metrics import JobMetrics
from marketlens.streaming.ordered import Step, Steps, job_id

# Smaller steps are decoded separately by each sink, avoiding the extra Spark job that populates the cache.
SHARED_STEP_MESSAGES = 100_000


def start_quote_relay(
    spark: SparkSession,
    source: Topic,
    archive: SymbolArchive,
    processed: Topic,
    checkpoint: str,
    options: RunOptions = FOLLOW,
    metrics: JobMetrics | None = None,
) -> Job:
    """Decode raw quotes, add spread and order imbalance, archive them and republish them."""
    return _start_relay(
        spark, QUOTES, source, archive, processed, checkpoint, options, metrics
    )


def start_bar_relay(
    spark: SparkSession,
    source: Topic,
    archive: SymbolArchive,
    processed: Topic,
    checkpoint: str,
    options: RunOptions = FOLLOW,
    metrics: JobMetrics | None = None,
) -> Job:
    """Decode raw bars, archive them and republish them."""
    return _start_relay(
        spark, BARS, source, archive, processed, checkpoint, options, metrics
    )


def archived_form(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Convert raw topic records to the format the relay archives for this message kind."""
    return (
        enrich(payloads.decode_quotes(records))
        if kind is QUOTES
        else payloads.decode_bars(records)
    )


def backfill(
    spark: SparkSession,
    source: Topic,
    kind: MessageKind,
    archive: SymbolArchive,
    days: Collection[date] | None = None,
) -> None:
    """Replay the raw topic, or selected UTC days, and overwrite each affected symbol and day. Idempotent."""
    archive.replace_days(archived_form(_read_for_replay(spark, source, days), kind))


def fill_gaps(
    spark: SparkSession,
    source: Topic,
    kind: MessageKind,
    archive: SymbolArchive,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Insert raw topic messages that are missing from the archive, and return the affected symbols and days."""
    return archive.fill_gaps(archived_form(_read_for_replay(spark, source, days), kind))


def _read_for_replay(
    spark: SparkSession, source: Topic, days: Collection[date] | None
) -> DataFrame:
    return (
        source.read(spark)
        if days is None
        else source.seek(spark, list(map(Stretch.of_day, days))).all_rows()
    )


@dataclass(eq=False)
class _DecodedStep:
    records: DataFrame
    rows: DataFrame
    users: int = 0
    is_filled: bool = False
    filling: Lock = field(default_factory=Lock)


class _DecodedStepCache:
    """Reference-counted cache of decoded steps, shared between sinks. No sink blocks on another's write."""

    def __init__(self, kind: MessageKind):
        self._kind, self._lock = kind, Lock()
        self._held: list[_DecodedStep] = []

    @contextmanager
    def of(self, records: DataFrame) -> Iterator[DataFrame]:
        with self._lock:
            step = next(
                (entry for entry in self._held if entry.records.sameSemantics(records)),
                None,
            )
            if step is None:
                step = _DecodedStep(
                    records, archived_form(records, self._kind).persist()
                )
                self._held.append(step)
            step.users += 1
        try:
            # Populate the cache first, or each sink's tasks would decode the same partition on different executors.
            with step.filling:
                if not step.is_filled:
                    step.rows.count()
                    step.is_filled = True
            yield step.rows
        finally:
            with self._lock:
                step.users -= 1
                if not step.users:
                    self._held.remove(step)
                    step.rows.unpersist()


def _start_relay(
    spark: SparkSession,
    kind: MessageKind,
    source: Topic,
    archive: SymbolArchive,
    processed: Topic,
    checkpoint: str,
    options: RunOptions,
    metrics: JobMetrics | None,
) -> Job:
    """Start a separate query for each sink, so that a slow archive does not delay the dashboard."""
    archive.require_checkpoint(spark, checkpoint)
    relay_id = job_id(spark, checkpoint)
    is_invalid = ~(
        market.is_complete_quote() if kind is QUOTES else market.is_valid_bar()
    )
    # Skip the cache with metrics (each sink times its own decoding) or plain streams (they never share a batch).
    step_cache = (
        _DecodedStepCache(kind)
        if isinstance(source, FileBackedSource) and not metrics
        else None
    )

    def write_archive(df: DataFrame, step: Step) -> None:
        archive.append_batch(df, step.number, more_waiting=step.behind > 0)

    def republish(df: DataFrame, step: Step) -> None:
        processed.publish(
            payloads.encode(df, archive.fields), f"{relay_id}-{step.number}"
        )

    def make_writer(
        sink: str, write: Callable[[DataFrame, Step], None], is_written: Column
    ) -> DataStreamWriter:
        def process_step(records: DataFrame, step: Step) -> None:
            if step_cache and step.cut.messages >= SHARED_STEP_MESSAGES:
                with step_cache.of(records) as df:
                    return write(df, step)
            df = archived_form(records, kind)
            with (
                metrics.measuring(sink, source.name, step, df, is_written, is_invalid)
                if metrics
                else nullcontext()
            ):
                write(df, step)

        return Steps(
            spark, f"{checkpoint}/{sink}/steps", process_step, options, any_order=True
        ).of_source(source, checkpoint)

    writers = {
        "archive": make_writer("archive", write_archive, F.col("symbol").isNotNull()),
        "topic": make_writer("topic", republish, F.lit(True)),
    }
    return start_writers(writers, checkpoint, options)
