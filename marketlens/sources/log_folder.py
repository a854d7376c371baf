"""Read logs from a folder of rotated text files, or of Parquet files with one row per rotated file.

Each file is read once, on discovery, so it must be moved in atomically. For files that are still being
written, see ``growing_logs``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.running import with_position
from marketlens.schemas import LOG_FILE, ddl
from marketlens.sources import files
from marketlens.sources.topics import EARLIEST, should_skip_existing


@dataclass(frozen=True)
class LogFolder:
    """A log source whose ``file_format`` is ``text`` or ``parquet``. Text files are identified by relative path."""

    path: str
    file_format: str = "text"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one ``(file, content, closed_at)`` row per file."""
        if self.file_format != "text":
            return (
                spark.read.format(self.file_format)
                .schema(ddl(LOG_FILE))
                .load(self.path)
            )
        return self._as_files(
            spark.read.options(**files.NESTED).text(self.path, wholetext=True)
        )

    def read_stream(
        self,
        spark: SparkSession,
        start: str = EARLIEST,
        bookmark: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream files as they arrive.

        Starting at ``latest`` skips the files that exist on the first run. Their names are persisted
        in the ``bookmark`` folder, so files that arrive during later downtime are not skipped.
        """
        if self.file_format == "text":
            options = files.NESTED | {"wholetext": "true"}
            text_df = files.stream_files(
                spark, self.path, {"value": "string"}, "text", batch_limit, **options
            )
            stream_df = self._as_files(text_df)
        else:
            stream_df = files.stream_files(
                spark, self.path, LOG_FILE, self.file_format, batch_limit
            )
        if not should_skip_existing(start, bookmark):
            return files.spread(stream_df, "file")
        skipped_files_df = files.read_or_create_snapshot(
            self.read(spark).select("file"), bookmark
        )
        return stream_df.join(skipped_files_df, "file", "left_anti")

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read text files as ``(file, line_no, line)``, for files too large to fit in one row.

        Spark reads a large file in splits. A line's sort key is its split's byte offset plus its row number
        in the split; the offset is doubled because a split may hold one more line than it has bytes.
        """
        lines_df = (
            spark.read.options(**files.NESTED)
            .text(self.path)
            .select(
                self._file_name(spark).alias("file"),
                F.col("value").alias("line"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("read_order"),
            )
        )
        row_number = F.row_number().over(
            Window.partitionBy("file", "split").orderBy("read_order")
        )
        keyed_df = lines_df.withColumn("place", 2 * F.col("split") + row_number)
        return with_position(keyed_df, ["file"], "place").select(
            "file", (F.col("position") + 1).alias("line_no"), "line"
        )

    def _as_files(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            self._file_name(text_df.sparkSession).alias("file"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("closed_at"),
        )

    def _file_name(self, spark: SparkSession) -> Column:
        folder = files.get_absolute_path(spark, self.path).rstrip("/") + "/"
        encoded_path = F.regexp_replace(
            "_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", ""
        )
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.when(
            path.startswith(folder), F.substr(path, F.lit(len(folder) + 1))
        ).otherwise(path)
