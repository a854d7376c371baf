"""I/O helpers for any file system Spark is configured to use: local, HDFS or an object store."""

import uuid
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import Fields, ddl
from marketlens.session import with_defaults

# Metadata log of a streaming file sink. Readers only see the committed files listed in it.
SINK_LOG = "_spark_metadata"
# Write option: create a _SUCCESS marker on completion, regardless of the cluster default.
SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Read option: include files in subfolders.
NESTED = {"recursiveFileLookup": "true"}
# Read option: verify Parquet page checksums.
VERIFIED = {"parquet.page.verify-checksum.enabled": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if the path does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """The names of what a folder holds; none if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def on_same_filesystem(spark: SparkSession, paths: Iterable[str]) -> bool:
    """Return whether all paths share a file system, so files can be renamed between them."""
    return len({_open(spark, path)[0].getUri().toString() for path in paths}) == 1


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file if the path does not exist, and return whether it was created."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _open(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return commit_staged_path(spark, staging_path, path)


def make_staging_path(path: str) -> str:
    """Return a unique staging path in the same folder, hidden from readers by its leading underscore."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def commit_staged_path(spark: SparkSession, draft: str, path: str) -> bool:
    """Rename ``draft``, staged by this run, to ``path``. If ``path`` exists, delete ``draft`` and return False."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path) and fs.rename(_open(spark, draft)[1], hadoop_path):
        return True
    remove_folder(spark, draft)
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not rename {draft} to {path}.")
    return False


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The destination must not exist."""
    fs, destination = _open(spark, to)
    make_folder(spark, destination.getParent().toString())
    if fs.exists(destination) or not fs.rename(_open(spark, path)[1], destination):
        raise OSError(f"Could not rename {path} to {to}.")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Callers must only pass folders they wrote in this run."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)


class FolderCleaner:
    """Tracks folders written by this run and deletes replaced ones after a ``grace`` period.

    The grace period lets in-flight readers finish. It is measured on the clock that supplies ``now``.
    """

    def __init__(self, grace: float):
        self._grace = grace
        self._made = set()
        self._replaced = deque()

    def made(self, path: str) -> None:
        """Track a folder created by this run."""
        self._made.add(path)

    def keep_only(
        self, spark: SparkSession, current: Iterable[str], now: float
    ) -> None:
        """Mark tracked folders not in ``current`` as replaced, and delete those whose grace period has expired."""
        replaced_paths = self._made.difference(current)
        self._made -= replaced_paths
        self._replaced.extend((now, path) for path in replaced_paths)
        while self._replaced and self._replaced[0][0] + self._grace <= now:
            remove_folder(spark, self._replaced.popleft()[1])


def inline_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return options for writing many small Parquet files with page checksums. Read them with ``VERIFIED``.

    On local or mounted disks, this disables Hadoop's sidecar checksum files, which cost as much to create as
    the data files. Other file systems and a user-configured ``fs.file.impl`` are not overridden.
    """
    options = {"parquet.page.write-checksum.enabled": "true"}
    if spark.conf.get("fs.file.impl", None) or spark._jsc.hadoopConfiguration().get(
        "fs.file.impl"
    ):
        return options
    return options | {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def ensure_not_streaming_sink(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the folder is a streaming sink, where readers would not see batch writes."""
    if exists(spark, f"{path}/{SINK_LOG}"):
        raise ValueError(
            f"{path} is written by a streaming job; write to another folder."
        )


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in fields.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_single_row_df(
    spark: SparkSession, fields: Fields, values: dict
) -> DataFrame:
    """Create a single-row DataFrame. Fields missing from ``values`` are null."""
    return spark.range(1, numPartitions=1).select(
        *(
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in fields.items()
        )
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], fields: Fields, **options: str
) -> DataFrame:
    """Read the given Parquet paths into one DataFrame, which is empty if there are no paths."""
    if not paths:
        return create_empty_df(spark, fields)
    # Cap listing parallelism; given many folders, Spark would launch one task per folder by default.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with with_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.schema(ddl(fields)).options(**options).parquet(*paths)


def read_table(
    spark: SparkSession, path: str, fields: Fields, **options: str
) -> DataFrame:
    """Read a Parquet table with an explicit schema, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, fields)
    return (
        spark.read.schema(ddl(fields)).options(**options).parquet(path).select(*fields)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    fields: Fields,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files in a folder, oldest first. If ``path`` is a single file, it is read only once."""
    fs, hadoop_path = _open(spark, path)
    make_folder(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        # The file source requires a folder or a glob, so match the single file with a glob.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    # The default maxFileAge would skip files that are copied in with an old modification time.
    reader = spark.readStream.format(file_format).options(
        maxFileAge="36500d", **options
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(ddl(fields)).load(path)


def stream_paths(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream a folder like ``stream_files``, but return only each file's ``path`` without opening it."""
    binary_file_fields = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }
    return stream_files(
        spark, path, binary_file_fields, "binaryFile", **options
    ).select("path")


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition raw text by ``key`` across all cores, since parsing is far slower than reading.

    Batch input with at least one partition per core is returned unchanged. Streams are always
    repartitioned, because a micro-batch contains only a few files.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if rows.isStreaming or rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def read_or_create_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Read the snapshot at ``path``, first writing ``rows`` there if no completed snapshot exists."""
    spark = rows.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("append").options(**SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
