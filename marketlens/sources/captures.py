"""Readers for captured data: a folder of Parquet tables, each a file or folder named ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.schemas import RECEIVED_AT, SEQ, MessageKind, ddl
from marketlens.sources.backlog import Backlog, Stretch
from marketlens.sources.files import NESTED, spread, stream_files, stream_paths
from marketlens.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "feed_frames": schemas.FRAME,
    "quote_topic": schemas.TOPIC_RECORD,
    "bar_topic": schemas.TOPIC_RECORD,
    "quote_ticks": SEQ | schemas.QUOTE | RECEIVED_AT,
    "minute_bars": SEQ | schemas.BAR | RECEIVED_AT,
    "watchlists": schemas.WATCHLIST,
    "log_lines": schemas.LOG_LINE,
    "log_files": schemas.LOG_FILE,
}
# Tables whose rows are parsed on read, mapped to the unique key to repartition by.
_REPARTITION_KEYS = {
    "feed_frames": "seq",
    "quote_topic": "seq",
    "bar_topic": "seq",
    "log_files": "file",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a ``TABLE_SCHEMAS`` table within a capture folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    path = table_path(folder, name)
    return _repartition_for_parsing(
        spark.read.schema(ddl(TABLE_SCHEMAS[name])).parquet(path), name
    )


def replay(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a captured table as a stream."""
    path = table_path(folder, name)
    return _repartition_for_parsing(
        stream_files(spark, path, TABLE_SCHEMAS[name]), name
    )


def get_captured_topic(folder: str, kind: MessageKind) -> FolderTopic:
    """Return the captured raw topic for quotes or bars."""
    return FolderTopic(table_path(folder, f"{kind.name}_topic"), kind.raw_topic)


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ranges of ``order_col``, a non-null integer column."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(F.percentile_approx(order_col, quantiles, 1_000)).first()[
        0
    ] or [0] * len(quantiles)
    lower_filters = [F.lit(True), *(order_col > boundary for boundary in boundaries)]
    upper_filters = [*(order_col <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


@dataclass(frozen=True)
class FrameSource:
    """Source of captured feed frames ``(seq, value, received_at)`` stored as Parquet or JSON Lines.

    Files with overlapping ``seq`` ranges must be published atomically, e.g. by renaming a folder into place.
    """

    path: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the frames captured so far."""
        reader = spark.read.format(self.file_format).schema(ddl(schemas.FRAME))
        return spread(reader.load(self.path, **NESTED), "seq")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new frames. Each micro-batch reads all new files, as ``seq`` ranges may overlap."""
        return spread(
            stream_files(spark, self.path, schemas.FRAME, self.file_format, **NESTED),
            "seq",
        )

    def new_files(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each file as it is discovered."""
        return stream_paths(spark, self.path, **NESTED)

    def backlog(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        ranges: Sequence[Stretch] | None = None,
    ) -> Backlog:
        """Return a backlog of the frames in ``paths``, optionally limited to those within any of ``ranges``."""
        return Backlog.of_files(
            paths,
            spark.read.format(self.file_format).schema(ddl(schemas.FRAME)).load,
            ranges,
        )


def _repartition_for_parsing(df: DataFrame, name: str) -> DataFrame:
    return spread(df, _REPARTITION_KEYS[name]) if name in _REPARTITION_KEYS else df
