"""Metrics for the library's streaming jobs, stored with the same metric columns as the log monitor's tables.

``JobMetrics`` records one row per relay step, including data quality and lag.
``ProgressRecorder`` stores Spark's progress report for every micro-batch of any job.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from marketlens.functions.log_text import PROGRESS
from marketlens.operators import progress
from marketlens.operators.columns import union_all
from marketlens.schemas import Fields
from marketlens.session import cached, side_by_side
from marketlens.sources import files
from marketlens.sources.live import LiveTable
from marketlens.streaming.ordered import Step


def _build_step_fields(metric_fields: Fields) -> Fields:
    return {"sink": "string", "batch_no": "bigint"} | {
        name: data_type
        for name, data_type in metric_fields.items()
        if name not in progress.RECORD_KEY
    }


_COUNT_COLUMNS = (
    "first_seq",
    "last_seq",
    "written_rows",
    "faulty_messages",
    "messages_behind",
)
_BATCH_FIELDS = _build_step_fields(progress.BATCH_METRICS) | dict.fromkeys(
    _COUNT_COLUMNS, "bigint"
)
_SOURCE_FIELDS = _build_step_fields(progress.SOURCE_METRICS)
_REPORT_FIELDS = {"query": "string", "batch_no": "bigint", "report": "string"}
_LAST_EVENT_SECONDS = 60


class _TablePerWriter:
    """Keeps a separate live table for each writer, since a live table supports only a single writer."""

    def __init__(self, spark: SparkSession, folder: str, fields: Fields):
        self.spark = spark
        self.folder = folder
        self.fields = fields
        self._tables: dict[str, LiveTable] = {}

    def add(self, writer_id: str, batch_id: int, row: dict) -> None:
        self._table(writer_id).append(
            files.create_single_row_df(self.spark, self.fields, row), batch_id
        )

    def read(self) -> DataFrame:
        dfs = (
            self._table(writer_id).read()
            for writer_id in files.list_folder(self.spark, self.folder)
        )
        return union_all([files.create_empty_df(self.spark, self.fields), *dfs])

    def _table(self, writer_id: str) -> LiveTable:
        return self._tables.setdefault(
            writer_id, LiveTable(self.spark, f"{self.folder}/{writer_id}", self.fields)
        )


class JobMetrics:
    """Batch and source metrics tables for one job, stored under one folder with a row per sink and step.

    A step's messages are counted once, before the sink reads them. A retried step keeps the
    metrics from its first successful attempt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._batches = _TablePerWriter(spark, f"{folder}/batches", _BATCH_FIELDS)
        self._sources = _TablePerWriter(spark, f"{folder}/sources", _SOURCE_FIELDS)
        self._last_start: dict[str, float] = {}

    def batches(self) -> DataFrame:
        """Return row counts, rates and phase durations in milliseconds.

        The commit duration is null because metrics are written before the step commits.
        ``faulty_messages`` counts incomplete quotes or invalid bars.
        """
        return self._batches.read()

    def sources(self) -> DataFrame:
        """Return the first, last and latest ``seq`` as offsets, and the number of pending messages as lag."""
        return self._sources.read()

    @contextmanager
    def measuring(
        self,
        sink: str,
        source: str,
        step: Step,
        df: DataFrame,
        is_written: Column,
        is_invalid: Column,
    ) -> Iterator[None]:
        """Cache and count a step's rows, time the enclosed write, and record metrics if it succeeds."""
        planned_at = time.time()
        with cached(df):
            counts = df.agg(
                F.count("*"), F.count_if(is_written), F.count_if(is_invalid)
            ).first()
            fetched_at = time.time()
            yield
        ended_at, message_count = time.time(), counts[0]
        durations = step.seconds | {
            "queryPlanning": planned_at - step.started - sum(step.seconds.values()),
            "getBatch": fetched_at - planned_at,
            "addBatch": ended_at - fetched_at,
            progress.TOTAL_DURATION_KEY: ended_at - step.started,
        }
        interval, self._last_start[sink] = (
            step.started - self._last_start.get(sink, step.started),
            step.started,
        )
        metrics = {
            "sink": sink,
            "batch_no": step.number,
            "timestamp": datetime.fromtimestamp(step.started, UTC).isoformat(
                timespec="milliseconds"
            ),
            "description": source,
            "inputRowsPerSecond": _messages_per_second(message_count, interval),
            "processedRowsPerSecond": _messages_per_second(
                message_count, ended_at - step.started
            ),
            "first_seq": step.cut.first_seq,
            "last_seq": step.cut.last_seq,
            **dict(zip(("numInputRows", "written_rows", "faulty_messages"), counts)),
            **dict(
                zip(
                    progress.OFFSETS,
                    (step.cut.first_seq, step.cut.last_seq, step.newest_seq),
                )
            ),
            **dict.fromkeys(("messages_behind", *progress.LAGS), step.behind),
            **{
                f"duration_{phase}": max(round(1000 * seconds), 0)
                for phase, seconds in durations.items()
            },
        }
        tables = (self._batches, self._sources)
        side_by_side(
            df.sparkSession,
            *(partial(table.add, sink, step.number, metrics) for table in tables),
        )


class ProgressRecorder(StreamingQueryListener):
    """Context manager that records progress reports for the session's streaming queries started within it.

    No log file is required. Spark delivers each report after its batch, so the last one may be lost in a crash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._streams = spark.streams
        self._reports = _TablePerWriter(spark, folder, _REPORT_FIELDS)
        self._running = set()
        self._changed = threading.Condition()

    def batches(self) -> DataFrame:
        """Return row counts, rates and phase durations in milliseconds per ``query`` and ``batch_no``."""
        return self._keyed(progress.batch_metrics(self._parsed()))

    def sources(self, topic: str, partition: str = "0") -> DataFrame:
        """Return each source's rates, lag and offsets (for one topic partition) per ``query`` and ``batch_no``."""
        return self._keyed(
            progress.source_metrics(self._parsed(), topic, partition, every_source=True)
        )

    def __enter__(self) -> "ProgressRecorder":
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        """Wait for the termination events of stopped queries, then remove the listener.

        Events arrive in order, so a query's final progress report precedes its termination event.
        """
        active_run_ids = {query.runId for query in self._streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: self._running <= active_run_ids, _LAST_EVENT_SECONDS
            )
        self._streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        report = event.progress
        # Skip reports from idle queries, which use the ID of the next batch.
        if str(report.runId) in self._running and "addBatch" in report.durationMs:
            row = {
                "query": report.name or str(report.id),
                "batch_no": report.batchId,
                "report": report.json,
            }
            self._reports.add(str(report.id), report.batchId, row)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def _parsed(self) -> DataFrame:
        records_df = (
            self._reports.read()
            .toDF(*progress.RECORD_KEY, "record")
            .withColumn("kind", F.lit(PROGRESS))
        )
        return progress.unpack_reports(progress.with_report(records_df))

    def _keyed(self, metrics_df: DataFrame) -> DataFrame:
        return metrics_df.withColumnsRenamed(
            dict(zip(progress.RECORD_KEY, _REPORT_FIELDS))
        )


def _messages_per_second(message_count: int, seconds: float) -> float | None:
    return message_count / seconds if seconds > 0 else None
