"""Topics: ordered streams of keyless UTF-8 JSON messages, backed by Kafka or a folder.

A message is ``(seq, value, received_at)``, where ``seq`` is its arrival order. ``seq`` is propagated with
the payload through each pipeline stage, because parallel writers do not preserve row order.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import TOPIC_RECORD
from marketlens.session import cached, materialize
from marketlens.sources import files
from marketlens.sources.backlog import Backlog, Extent, Stretch, in_any_range

EARLIEST = "earliest"
LATEST = "latest"
_ROUTE_COLUMN = "route"


class Source(Protocol):
    """A streaming input for a job."""

    def read_stream(
        self,
        spark: SparkSession,
        start: str = EARLIEST,
        bookmark: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Read the source as a stream. Starting at ``latest`` may persist the position in the ``bookmark`` folder."""


@runtime_checkable
class FileBackedSource(Protocol):
    """A source whose messages are stored in files, so a job can load them on demand."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages."""

    def new_files(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each discovered file."""

    def backlog(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        ranges: Sequence[Stretch] | None = None,
    ) -> Backlog:
        """Return the messages in the given files, optionally restricted to ``ranges``."""


class Topic(Source, Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a batch, from the earliest message to the latest."""

    def seek(self, spark: SparkSession, ranges: Sequence[Stretch]) -> Backlog:
        """Return the messages in any of the given ranges, for ordered replay."""

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Publish messages from the executors. ``label`` is an idempotency key where the topic supports one."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each publish is committed atomically and exactly once.

    Files from one publish overlap in ``seq``, so a batch reads all new files regardless of ``batch_limit``;
    ``RunOptions.step_messages`` splits a backlog in arrival order. Published folders are named after the
    range they cover (see ``backlog``), so a step or a replay opens only those it needs.
    """

    path: str
    name: str = ""

    def read(self, spark: SparkSession) -> DataFrame:
        return files.spread(
            files.read_table(spark, self.path, TOPIC_RECORD, **files.NESTED), "seq"
        )

    def read_stream(
        self,
        spark: SparkSession,
        start: str = EARLIEST,
        bookmark: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        records_df = files.spread(
            files.stream_files(spark, self.path, TOPIC_RECORD, **files.NESTED), "seq"
        )
        last_skipped_seq = get_last_skipped_seq(spark, self, start, bookmark)
        return (
            records_df
            if last_skipped_seq is None
            else records_df.filter(F.col("seq") > last_skipped_seq)
        )

    def new_files(self, spark: SparkSession) -> DataFrame:
        return files.stream_paths(spark, self.path, **files.NESTED)

    def backlog(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        ranges: Sequence[Stretch] | None = None,
    ) -> Backlog:
        return Backlog.of_files(
            paths,
            lambda selected_paths: files.read_folders(
                spark, selected_paths, TOPIC_RECORD
            ),
            ranges,
        )

    def seek(self, spark: SparkSession, ranges: Sequence[Stretch]) -> Backlog:
        input_files = files.read_table(
            spark, self.path, TOPIC_RECORD, **files.NESTED
        ).inputFiles()
        return self.backlog(spark, map(unquote, input_files), ranges)

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        _publish_to_folders(
            messages_df.withColumn(_ROUTE_COLUMN, F.lit(0)), [self], label
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires the spark-sql-kafka package. ``batch_limit`` counts messages.

    Delivery is at least once. ``seq`` is sent in a header. A message without that header falls back to its
    offset, which reflects arrival order only if the topic has one partition. ``seek`` scans the whole topic once.
    """

    servers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self._subscription(spark)).load()
        )

    def read_stream(
        self,
        spark: SparkSession,
        start: str = EARLIEST,
        bookmark: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        options = self._subscription(spark) | {"startingOffsets": start}
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def seek(self, spark: SparkSession, ranges: Sequence[Stretch]) -> Backlog:
        return Backlog.of_table(
            materialize(self.read(spark).filter(in_any_range(ranges)))
        )

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        to_kafka(messages_df, self.name).write.format("kafka").options(
            **self._cluster()
        ).save()

    def _cluster(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}

    def _subscription(self, spark: SparkSession) -> dict[str, str]:
        """Build read options that split even a single-partition topic into one offset range per core."""
        min_partitions = str(spark.sparkContext.defaultParallelism)
        read_options = {
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": min_partitions,
        }
        return self._cluster() | read_options


def should_skip_existing(start: str, bookmark: str | None) -> bool:
    """Return whether a file-backed source should skip the data that exists on the first run."""
    if start != EARLIEST and (start != LATEST or bookmark is None):
        raise ValueError(
            f"Start at {EARLIEST!r}, or at {LATEST!r} with a bookmark folder."
        )
    return start == LATEST


def get_last_skipped_seq(
    spark: SparkSession, source: FileBackedSource, start: str, bookmark: str | None
) -> int | None:
    """Return the source's highest ``seq`` as of the job's first run, or ``None`` if nothing is skipped."""
    if not should_skip_existing(start, bookmark):
        return None
    return (
        files.read_or_create_snapshot(
            source.read(spark).agg(F.max("seq").alias("seq")), bookmark
        )
        .first()
        .seq
    )


def publish_routed(
    messages_df: DataFrame,
    route_by: str,
    topics: dict[str, Topic],
    label: str | None = None,
) -> None:
    """Route each message to a topic by its ``route_by`` column, dropping unmatched messages.

    The input is computed once, and folder topics on the same filesystem share a single write.
    """
    route_exprs = (
        F.when(F.col(route_by) == value, route_id)
        for route_id, value in enumerate(topics)
    )
    routed_df = messages_df.withColumn(
        _ROUTE_COLUMN, F.coalesce(*route_exprs, F.lit(None))
    ).dropna(subset=_ROUTE_COLUMN)
    targets = list(topics.values())
    all_folder_topics = all(isinstance(topic, FolderTopic) for topic in targets)
    if all_folder_topics and files.on_same_filesystem(
        messages_df.sparkSession, (topic.path for topic in targets)
    ):
        return _publish_to_folders(routed_df, targets, label)
    with cached(routed_df):
        for route_id, topic in enumerate(targets):
            topic.publish(routed_df.filter(F.col(_ROUTE_COLUMN) == route_id), label)


def _publish_to_folders(
    routed_df: DataFrame, topics: list[FolderTopic], label: str | None
) -> None:
    """Stage messages partitioned by topic while collecting statistics, then move each partition into its topic."""
    spark, label = routed_df.sparkSession, label or uuid.uuid4().hex
    target_paths = [f"{topic.path}/{label}" for topic in topics]
    for topic in topics:
        files.ensure_not_streaming_sink(spark, topic.path)
    if all(files.exists(spark, path) for path in target_paths):
        return
    staging_path = files.make_staging_path(target_paths[0])
    topic_name = F.lit([topic.name for topic in topics])[F.col(_ROUTE_COLUMN)]
    records_df = routed_df.withColumn("topic", topic_name).select(
        *TOPIC_RECORD, _ROUTE_COLUMN
    )
    try:
        for route_id, extent in enumerate(
            _write_staging(records_df, staging_path, len(topics))
        ):
            if extent.messages:
                topic_staging_path = files.make_staging_path(target_paths[route_id])
                files.move(
                    spark,
                    f"{staging_path}/{_ROUTE_COLUMN}={route_id}",
                    f"{topic_staging_path}/{extent.folder_name()}",
                )
                files.commit_staged_path(
                    spark, topic_staging_path, target_paths[route_id]
                )
    finally:
        files.remove_folder(spark, staging_path)


def _write_staging(
    records_df: DataFrame, staging_path: str, num_routes: int
) -> list[Extent]:
    """Write the records partitioned by route, and return each route's extent."""
    aggregates = [
        aggregate.alias(f"{field}_{route_id}")
        for route_id in range(num_routes)
        for field, aggregate in zip(
            Extent._fields, Extent.aggregates(F.col(_ROUTE_COLUMN) == route_id)
        )
    ]
    # Do not shuffle between here and the write: retried tasks are counted exactly once only in a job's final stage.
    observed_df = records_df.observe(observation := Observation(), *aggregates)
    # Sort within files so that each step can skip irrelevant pages using Parquet statistics.
    observed_df.sortWithinPartitions(_ROUTE_COLUMN, "seq").write.partitionBy(
        _ROUTE_COLUMN
    ).parquet(staging_path)
    metrics = observation.get
    return [
        Extent(*(metrics[f"{field}_{route_id}"] for field in Extent._fields))
        for route_id in range(num_routes)
    ]


def to_kafka(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    seq = F.col("seq").cast("string").cast("binary")
    header = F.struct(F.lit("seq").alias("key"), seq.alias("value"))
    return messages_df.select(
        F.lit(topic).alias("topic"), "value", F.array(header).alias("headers")
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    header = F.get(F.filter("headers", lambda header: header["key"] == "seq"), 0)
    seq = F.coalesce(header["value"].cast("string").try_cast("bigint"), "offset")
    return records_df.select(
        seq.alias("seq"), "topic", "value", F.col("timestamp").alias("received_at")
    )


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port,host:port/name``, or a folder topic for any other address."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not servers or not name:
            raise ValueError(f"Expected kafka://servers/topic, got {address!r}.")
        return KafkaTopic(servers, name)
    return FolderTopic(address, address.rstrip("/").rpartition("/")[2])
