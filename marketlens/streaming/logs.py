"""Streaming jobs that ingest logs from rolled files or by tailing active files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.functions.log_text import ERROR, PROGRESS, RECORD_PREFIX, WARN
from marketlens.operators import progress
from marketlens.operators.log_records import (
    assemble_records,
    classify,
    of_kind,
    split_records,
    with_headers,
)
from marketlens.operators.progress import RECORD_KEY
from marketlens.operators.running import RunningAggregator, running_count
from marketlens.schemas import LOG_LINE, QUOTES, Fields
from marketlens.session import cached, materialize, side_by_side
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.sources.live import LiveTable, SnapshotTable
from marketlens.sources.log_folder import LogFolder
from marketlens.sources.topics import should_skip_existing
from marketlens.streaming.job import (
    FOLLOW,
    DrainingJob,
    Job,
    RunOptions,
    start_foreach_batch,
    start_writers,
)
from marketlens.streaming.ordered import OutOfOrder

_RECORD = RECORD_KEY | {"record": "string"}
_ARCHIVED = (
    RECORD_KEY
    | {"line_count": "bigint", "log_time": "timestamp", "level": "string"}
    | _RECORD
)
# Lines are counted in blocks of 2**24 bytes.
_BYTE_BLOCKS = (24,)


class RecordAssembler:
    """Assembles multiline log records from ordered lines, across micro-batch boundaries.

    A record is complete once the next one starts. Until then it is buffered in a snapshot table
    and added to the next batch as a single line. Complete records are appended to the ``records``
    table, or passed to ``deliver`` if given, which takes the same arguments as a table's ``append``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliver: Callable[[DataFrame, int, bool], None] | None = None,
    ):
        self.spark, self.folder = spark, folder
        self.records = LiveTable(
            spark, f"{folder}/records", RECORD_KEY | {"kind": "string"} | _RECORD
        )
        self._deliver = deliver or self.records.append
        self._open = SnapshotTable(spark, f"{folder}/open", _RECORD)

    def start(
        self,
        lines: DataFrame,
        options: RunOptions = FOLLOW,
        prefix: str = RECORD_PREFIX,
    ) -> Job:
        """Consume a stream of ``(file, line_no, line)``. Lines out of order across batches fail the job."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id:
                starts = batch_df.groupBy("file").agg(F.min("line_no").alias("line_no"))
                for file, line_no, _ in (
                    starts.join(self._taken(batch_id), "file")
                    .filter("line_no <= taken")
                    .take(1)
                ):
                    raise OutOfOrder(
                        f"Line {line_no} of {file} arrived after later lines had been assembled."
                    )
            self._assemble(batch_df, batch_id, prefix)

        return start_foreach_batch(
            lines.select(*LOG_LINE), process_batch, f"{self.folder}/checkpoint", options
        )

    def follow(
        self,
        logs: GrowingLogs,
        options: RunOptions = FOLLOW,
        prefix: str = RECORD_PREFIX,
        show_newest: bool = True,
    ) -> Job:
        """Tail log files. With ``show_newest``, also emit each file's pending record after every batch.

        Line numbers start at the first line read and continue across rotations, so record keys stay unique.
        """
        if options.batch_limit:
            raise ValueError(
                "Batches of growing logs are limited by their bytes_per_batch."
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Populate the cache first. The branches below run concurrently and would each re-read the files.
            batch_df.count()
            counter = RunningAggregator(
                ["file"], "place", {"taken": running_count()}, _BYTE_BLOCKS
            )
            lines = counter.attach(batch_df, self._taken(batch_id)).select(
                "file", F.col("taken").alias("line_no"), "line"
            )
            # Assembly reads the lines twice, and Spark does not reuse a shuffle whose input is cached.
            self._assemble(materialize(lines), batch_id, prefix)
            if show_newest:
                self.flush()

        checkpoint = f"{self.folder}/checkpoint"
        from_end = should_skip_existing(options.start, checkpoint)
        stream_df = logs.read_stream(
            self.spark, f"{checkpoint}/batches", from_end, options.once
        )
        job = start_foreach_batch(
            stream_df, process_batch, checkpoint, FOLLOW if options.once else options
        )
        return DrainingJob(job.queries) if options.once else job

    def flush(self) -> None:
        """Emit each file's pending record. Call this after the input has ended and the job has stopped.

        The records are written provisionally and replaced by the next batch, if any, so there are no duplicates.
        """
        if batch_id := self._open.next_batch():
            self._deliver(classify(self._open.before(batch_id)), batch_id, True)

    def _assemble(self, lines: DataFrame, batch_id: int, prefix: str) -> None:
        buffered_df = self._open.before(batch_id).toDF(*LOG_LINE)
        with cached(
            assemble_records(lines.unionByName(buffered_df), prefix)
        ) as records:
            last_record = F.max_by(
                F.struct("first_line", "record"), "first_line"
            ).alias("last")
            self._open.replace(
                records.groupBy("file").agg(last_record).select("file", "last.*"),
                batch_id,
            )
            pending_df = self._open.before(batch_id + 1)
            self._deliver(
                records.join(pending_df, list(RECORD_KEY), "left_anti"), batch_id, False
            )

    def _taken(self, batch_id: int) -> DataFrame:
        """Return each file's last line number processed before this batch, as the ``taken`` column."""
        last_line = F.col("first_line") + F.regexp_count("record", F.lit("\n"))
        return self._open.before(batch_id).select("file", last_line.alias("taken"))


class LogArchive:
    """Archives complete records from tailed logs exactly once, in a table partitioned by UTC log date.

    Records without a log time have a null ``day``. A record may span rotations.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.table = LiveTable(
            spark, f"{folder}/archive", _ARCHIVED | {"day": "date"}, "day", name
        )
        self._assembler = RecordAssembler(spark, folder, self._store)

    def start(
        self,
        logs: GrowingLogs,
        options: RunOptions = FOLLOW,
        prefix: str = RECORD_PREFIX,
    ) -> Job:
        """Tail the logs and archive each record once the next one starts."""
        return self._assembler.follow(logs, options, prefix, show_newest=False)

    def flush(self) -> None:
        """Archive each log's pending record after the job has stopped. The record is updated if the log resumes."""
        self._assembler.flush()

    def _store(self, records: DataFrame, batch_id: int, provisional: bool) -> None:
        line_count = F.regexp_count("record", F.lit("\n")).cast("bigint") + 1
        enriched_df = with_headers(records).withColumns(
            {"line_count": line_count, "day": to_utc_date("log_time")}
        )
        self.table.append(
            enriched_df.select(*self.table.fields).hint("rebalance", "day"),
            batch_id,
            provisional,
        )


class LogMonitor:
    """Maintains live tables of batch metrics, source metrics, errors and warnings under one folder.

    Logs are processed exactly once, even across restarts. Malformed progress reports are skipped. The
    source table shows the offsets of one ``topic`` and ``partition``. A tailed file's latest record
    is written provisionally, and its rows are replaced as it grows. If ``name`` is given, the tables are
    registered in the session catalog as ``<name>_batches``, ``_sources``, ``_errors`` and ``_warnings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str = QUOTES.raw_topic,
        partition: str = "0",
        name: str | None = None,
    ):
        def make_table(suffix: str, fields: Fields) -> LiveTable:
            return LiveTable(
                spark, f"{folder}/{suffix}", fields, name=name and f"{name}_{suffix}"
            )

        self.spark = spark
        self.folder = folder
        self.topic = topic
        self.partition = partition
        self.batches = make_table("batches", progress.BATCH_METRICS)
        self.sources = make_table("sources", progress.SOURCE_METRICS)
        self.errors = make_table("errors", _RECORD)
        self.warnings = make_table("warnings", _RECORD)
        self._assembler = RecordAssembler(spark, folder, self._tabulate)

    def start(
        self,
        logs: LogFolder | GrowingLogs,
        options: RunOptions = FOLLOW,
        prefix: str = RECORD_PREFIX,
    ) -> Job:
        """Ingest rolled files as they appear, or tail active files for new lines."""
        if isinstance(logs, GrowingLogs):
            return self._assembler.follow(logs, options, prefix)
        checkpoint = f"{self.folder}/checkpoint"
        stream_df = options.follow(self.spark, logs, checkpoint)
        writer = split_records(stream_df, prefix).writeStream.foreachBatch(
            self._tabulate
        )
        return start_writers({"batches": writer}, checkpoint, options)

    def _tabulate(
        self, records: DataFrame, batch_id: int, provisional: bool = False
    ) -> None:
        parsed_df = progress.with_report(of_kind(records, PROGRESS, ERROR, WARN))
        alert_text = F.when(F.col("kind") != PROGRESS, F.col("record"))
        with cached(parsed_df.withColumn("record", alert_text)) as batch_df:
            reports_df = progress.unpack_reports(batch_df)
            outputs = {
                self.batches: progress.batch_metrics(reports_df),
                self.sources: progress.source_metrics(
                    reports_df, self.topic, self.partition
                ),
                self.errors: of_kind(batch_df, ERROR),
                self.warnings: of_kind(batch_df, WARN),
            }
            first_write, *other_writes = (
                partial(table.append, df, batch_id, provisional)
                for table, df in outputs.items()
            )
            # Run one write first to populate the cache, or each would re-parse the reports on another executor.
            first_write()
            side_by_side(self.spark, *other_writes)
