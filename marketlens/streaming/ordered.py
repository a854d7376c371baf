"""Stream processing in steps of bounded size, in arrival order.

A micro-batch reads all available data, so it never ends partway through a send. It is then split by
``seq`` into *steps*, which are numbered consecutively across batches and checkpointed on completion.
A restart resumes at the first incomplete step. A message that arrives out of order relative to completed
steps is an error, since processing it would silently produce different results than a replay.

For a file-backed source, a micro-batch contains only the new file paths. Each step then reads its
own range from them (see ``backlog``), so the backlog is never cached or copied, regardless of its size.
"""

import json
import math
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlens.operators.columns import union_all
from marketlens.session import cached
from marketlens.sources import files
from marketlens.sources.backlog import Backlog, BacklogSlice, Stretch
from marketlens.sources.topics import Source, FileBackedSource, get_last_skipped_seq
from marketlens.streaming.job import Job, RunOptions, start_writers

_INITIAL_STATE = {"first_step": 0, "steps": 0, "last_seq": None}


class OutOfOrder(ValueError):
    """Raised when a message arrives after one with a higher ``seq`` has been processed."""


@dataclass(frozen=True)
class Step:
    """One slice (``cut``) of a backlog that ends at ``newest_seq``, with ``behind`` messages remaining after it.

    ``started`` is the step's start time as a Unix timestamp. ``seconds`` holds the duration of each phase
    that ran before its messages were identified, keyed by the phase names in Spark's progress reports.
    """

    number: int
    cut: BacklogSlice
    newest_seq: int
    behind: int
    started: float
    seconds: dict[str, float]


def start_in_order(
    stream_df: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    """Call ``process`` with each step's rows (computed once) and number, for any stream. It must be idempotent."""
    runner = Steps(
        stream_df.sparkSession,
        f"{checkpoint}/steps",
        lambda df, step: process(df, step.number),
        options,
    )
    return start_writers({"batches": runner.of_stream(stream_df)}, checkpoint, options)


def follow_in_order(
    spark: SparkSession,
    source: Source | FileBackedSource,
    transform: Callable[[DataFrame], DataFrame],
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    """Apply ``transform`` to each step's messages, then call ``process`` with the cached result and step number."""

    def process_step(messages: DataFrame, step: Step) -> None:
        with cached(transform(messages)) as df:
            process(df, step.number)

    writer = Steps(spark, f"{checkpoint}/steps", process_step, options).of_source(
        source, checkpoint
    )
    return start_writers({"batches": writer}, checkpoint, options)


def follow_in_any_order(
    spark: SparkSession,
    source: Source | FileBackedSource,
    transform: Callable[[DataFrame], DataFrame],
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    """Like ``follow_in_order``, for order-independent work: late messages are accepted and results are not cached."""

    def process_step(messages: DataFrame, step: Step) -> None:
        process(transform(messages), step.number)

    ensure_numbering_unit(spark, checkpoint, "steps")
    writer = Steps(
        spark, f"{checkpoint}/steps", process_step, options, any_order=True
    ).of_source(source, checkpoint)
    return start_writers({"batches": writer}, checkpoint, options)


def follow_multiple_sources(
    spark: SparkSession,
    sources: dict[str, FileBackedSource],
    process: Callable[[str, DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    """Call ``process`` with the source name, messages and step number for each step of several sources.

    One query monitors all sources, and each micro-batch processes their new files one source at a time. Step
    numbers are consecutive across sources and stable across retries, so all sources can write to the same tables.
    """
    ensure_numbering_unit(spark, checkpoint, "steps")
    step_counts: dict[str, int] = {}

    def make_runner(name: str) -> Steps:
        def process_step(messages: DataFrame, step: Step) -> None:
            process(
                name,
                messages,
                step.number + sum(step_counts.values()) - step_counts[name],
            )

        return Steps(
            spark, f"{checkpoint}/{name}/steps", process_step, options, any_order=True
        )

    runners = {name: make_runner(name) for name in sources}
    handlers = {
        name: runners[name].of_paths(source, f"{checkpoint}/{name}")
        for name, source in sources.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.collect()
        step_counts.update(
            {name: runners[name].taken_through(batch_id - 1) for name in sources}
        )
        for name, process_paths in handlers.items():
            process_paths(
                [row.path for row in new_files if row.source == name], batch_id
            )
            step_counts[name] = runners[name].taken_through(batch_id)

    files_df = union_all(
        source.new_files(spark).withColumn("source", F.lit(name))
        for name, source in sources.items()
    )
    return start_writers(
        {"batches": files_df.writeStream.foreachBatch(process_batch)},
        checkpoint,
        options,
    )


def ensure_numbering_unit(spark: SparkSession, checkpoint: str, unit: str) -> None:
    """Fail if the job previously numbered its writes by another unit, since its table accepts each number once."""
    files.create_text(spark, f"{checkpoint}/numbered-by", unit)
    if (stored_unit := files.read_text(spark, f"{checkpoint}/numbered-by")) != unit:
        raise ValueError(
            f"{checkpoint} counts {stored_unit}, and cannot go on in {unit}."
        )


def job_id(spark: SparkSession, checkpoint: str) -> str:
    """Return a job ID that is stable for the lifetime of the checkpoint."""
    files.create_text(spark, f"{checkpoint}/job-id", uuid.uuid4().hex)
    return files.read_text(spark, f"{checkpoint}/job-id")


class Steps:
    """Splits a query's micro-batches into steps, storing each batch's plan and completion markers in a folder.

    With ``any_order``, a micro-batch may contain messages that are out of order relative to earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        process: Callable[[DataFrame, Step], None],
        options: RunOptions,
        any_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.process = process
        self.options = options
        self.any_order = any_order
        self._own = files.FolderCleaner(grace=0)

    def of_stream(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that caches each micro-batch of the stream and processes it in steps."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            cutoff = self._replayed_through(batch_id)
            with cached(
                batch_df if cutoff is None else batch_df.filter(F.col("seq") > cutoff)
            ) as cached_df:
                self._work_off(
                    lambda: Backlog.of_table(cached_df), batch_id, lambda df: df
                )

        return stream_df.writeStream.foreachBatch(process_batch)

    def of_source(
        self, source: Source | FileBackedSource, checkpoint: str
    ) -> DataStreamWriter:
        """Return a writer that processes a source in steps, using range reads if it is file-backed."""
        if not isinstance(source, FileBackedSource):
            return self.of_stream(self.options.follow(self.spark, source, checkpoint))
        process_paths = self.of_paths(source, checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_paths([row.path for row in batch_df.collect()], batch_id)

        return source.new_files(self.spark).writeStream.foreachBatch(process_batch)

    def of_paths(
        self, source: FileBackedSource, checkpoint: str
    ) -> Callable[[list[str], int], None]:
        """Return a function that processes a micro-batch in steps, given the new file paths and the batch ID."""
        last_skipped_seq = get_last_skipped_seq(
            self.spark, source, self.options.start, f"{checkpoint}/bookmark"
        )

        def process_paths(paths: list[str], batch_id: int) -> None:
            cutoffs = [
                seq
                for seq in (last_skipped_seq, self._replayed_through(batch_id))
                if seq is not None
            ]
            ranges = [Stretch(max(cutoffs) + 1)] if cutoffs else None
            self._work_off(
                lambda: source.backlog(self.spark, paths, ranges),
                batch_id,
                _repartition_for_parsing,
            )

        return process_paths

    def taken_through(self, batch_id: int) -> int:
        """Return the cumulative step count through ``batch_id``, which must be one of the two latest batches."""
        plan = self._plan_of(batch_id)
        return plan["first_step"] + plan["steps"]

    def _work_off(
        self,
        load_backlog: Callable[[], Backlog],
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        folder = f"{self.path}/{batch_id}"
        started_at = time.time()
        backlog, loaded_at = load_backlog(), time.time()
        if not files.exists(self.spark, f"{folder}/plan"):
            if not files.exists(self.spark, folder):
                self._own.made(folder)
            files.create_text(
                self.spark, f"{folder}/plan", json.dumps(self._plan(backlog, batch_id))
            )
        plan = self._plan_of(batch_id)
        wal_seconds = time.time() - loaded_at
        done_count = sum(
            name.startswith("done-") for name in files.list_folder(self.spark, folder)
        )
        last_done_seq = (
            int(files.read_text(self.spark, f"{folder}/done-{done_count - 1}"))
            if done_count
            else None
        )
        for index, step_slice in enumerate(
            backlog.cuts(plan["size"], done_count, last_done_seq), done_count
        ):
            lag = backlog.messages - index * plan["size"] - step_slice.messages
            durations = {
                "latestOffset": time.time() - started_at - wal_seconds,
                "walCommit": wal_seconds,
            }
            step = Step(
                plan["first_step"] + index,
                step_slice,
                backlog.last_seq,
                lag,
                started_at,
                durations,
            )
            self.process(transform(backlog.rows(step_slice)), step)
            files.create_text(
                self.spark, f"{folder}/done-{index}", str(step_slice.last_seq)
            )
            started_at, wal_seconds = time.time(), 0.0
        self._own.keep_only(
            self.spark, [f"{self.path}/{batch_id - 1}", folder], batch_id
        )

    def _plan(self, backlog: Backlog, batch_id: int) -> dict:
        previous = self._plan_of(batch_id - 1)
        step_size = self.options.step_messages
        is_late = (
            backlog.messages
            and previous["last_seq"] is not None
            and backlog.first_seq <= previous["last_seq"]
        )
        if is_late and not self.any_order:
            raise OutOfOrder(
                f"Message {backlog.first_seq} arrived after {previous['last_seq']} had been counted."
            )
        return {
            "first_step": previous["first_step"] + previous["steps"],
            "steps": math.ceil(backlog.messages / step_size),
            "size": step_size,
            "last_seq": backlog.last_seq if backlog.messages else previous["last_seq"],
        }

    def _replayed_through(self, batch_id: int) -> int | None:
        return (
            self._plan_of(batch_id - 1)["last_seq"]
            if self.options.drop_replayed and not self.any_order
            else None
        )

    def _plan_of(self, batch_id: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, f"{self.path}/{batch_id}/plan"))
            if batch_id >= 0
            else _INITIAL_STATE
        )


def _repartition_for_parsing(messages: DataFrame) -> DataFrame:
    return files.spread(messages, "seq")
