"""Start, monitor and stop the streaming queries that make up a job."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.session import cached
from marketlens.sources import files
from marketlens.sources.topics import EARLIEST, Source

DEFAULT_STEP_MESSAGES = 20_000_000
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    start            starting position for the first run only: ``earliest`` or ``latest``
    once             process the available input and stop instead of running continuously
    trigger_seconds  trigger interval; by default each batch starts as soon as the previous one ends
    batch_limit      maximum number of log files or Kafka messages fetched per batch
    step_messages    maximum number of messages per step for relays and arrival-order jobs
    drop_replayed    make arrival-order jobs skip messages behind their current position instead of failing
    """

    start: str = EARLIEST
    once: bool = False
    trigger_seconds: float | None = None
    batch_limit: int | None = None
    step_messages: int = DEFAULT_STEP_MESSAGES
    drop_replayed: bool = False

    def __post_init__(self):
        if self.step_messages < 1:
            raise ValueError("A step takes at least one message.")

    def follow(self, spark: SparkSession, source: Source, checkpoint: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return source.read_stream(
            spark, self.start, f"{checkpoint}/bookmark", self.batch_limit
        )

    def triggered(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Apply the configured trigger to the writer."""
        if self.once:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round((self.trigger_seconds or 0) * 1000)} milliseconds"
        )


FOLLOW = RunOptions()
ONCE = RunOptions(once=True)


class Job:
    """A group of related streaming queries, ordered upstream first. Exiting a ``with`` block stops them."""

    def __init__(self, queries: Iterable[StreamingQuery] = ()):
        self.queries = list(queries)

    def wait(self) -> None:
        """Block until all queries terminate. If any fails, stop the others and raise its error."""
        with self:
            while active_queries := [query for query in self.queries if query.isActive]:
                self._raise_failure()
                active_queries[0].awaitTermination(_POLL_SECONDS)
            self._raise_failure()

    def catch_up(self) -> None:
        """Block until all queries have processed the currently available input."""
        for query in self.queries:
            query.processAllAvailable()
            # The first call may have returned based on a source poll that was already in progress.
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Restarting the job resumes from its checkpoints."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def _raise_failure(self) -> None:
        for query in self.queries:
            if error := query.exception():
                raise error


class DrainingJob(Job):
    """A run-once job for a source that cannot report the end of its backlog to Spark."""

    def wait(self) -> None:
        """Block until the source is drained, then stop."""
        with self:
            self.catch_up()


def start_job_group(*starters: Callable[[], Job]) -> Job:
    """Start several jobs as one. If any fails to start, stop those already running."""
    job = Job()
    try:
        for start in starters:
            job.queries += start().queries
    except BaseException:
        job.stop()
        raise
    return job


def start_writers(
    writers: dict[str, DataStreamWriter], checkpoint: str, options: RunOptions
) -> Job:
    """Start each writer with its own checkpoint so that each output resumes independently."""

    def make_starter(name: str, writer: DataStreamWriter) -> Callable[[], Job]:
        location = f"{checkpoint}/{name}"
        configured_writer = (
            options.triggered(writer)
            .queryName(location)
            .option("checkpointLocation", location)
        )
        return lambda: Job([configured_writer.start()])

    return start_job_group(
        *(make_starter(name, writer) for name, writer in writers.items())
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    """Cache each micro-batch and pass it with its batch ID to ``process_batch``, which must be idempotent."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return start_writers(
        {"batches": stream_df.writeStream.foreachBatch(process_cached_batch)},
        checkpoint,
        options,
    )


def start_table_sink(
    stream_df: DataFrame, table_name: str, folder: str, options: RunOptions = FOLLOW
) -> Job:
    """Append a stream to the catalog table ``table_name``, storing its files and checkpoint under ``folder``.

    Spark's built-in file sink commits each batch exactly once to a single folder. It never compacts files,
    so it is best suited to large batches. Readers must call ``spark.catalog.refreshTable`` to see new batches.
    """
    checkpoint = f"{folder}/checkpoint"
    path = files.get_qualified_path(stream_df.sparkSession, f"{folder}/table")
    writer = options.triggered(stream_df.writeStream).options(
        path=path, checkpointLocation=checkpoint
    )
    return Job([writer.toTable(table_name, "parquet", queryName=checkpoint)])
