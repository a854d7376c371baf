"""Parse log text into classified multi-line records.

A line that begins with the record prefix starts a new record; all others are continuation lines.
Any lines before a file's first prefixed line form a separate record. A record is identified by its
``file`` and ``first_line``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import log_text
from marketlens.functions.clock import SECOND, period_start
from marketlens.functions.log_text import RECORD_PREFIX
from marketlens.operators.columns import with_column_evaluated_once
from marketlens.operators.running import LINE_NUMBER_BLOCK_BITS, with_position
from marketlens.session import materialize

# Lines are assembled in blocks of 2**16, a few megabytes of text.
LINE_BLOCK_BITS = 16


def split_lines(files: DataFrame) -> DataFrame:
    """Split whole files into lines numbered from 1. Supports LF, CRLF and CR line endings."""
    lines = F.split(log_text.normalize_line_endings(F.col("content")), "\n")
    return files.select("file", F.posexplode(lines).alias("index", "line")).select(
        "file", (F.col("index").cast("bigint") + 1).alias("line_no"), "line"
    )


def split_records(files: DataFrame, prefix: str = RECORD_PREFIX) -> DataFrame:
    """Split whole files into classified records. Requires no shuffle and supports streaming."""
    text = F.col("text")
    escaped_prefix = "".join(f"\\x{{{ord(character):x}}}" for character in prefix)
    records = F.split(text, f"\n(?={escaped_prefix})")
    start_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.when((index == 0) | line.startswith(prefix), index + 1),
    )
    pairs = F.arrays_zip(
        F.array_compact(start_lines).alias("first_line"), records.alias("record")
    )
    return classify(
        files.select(
            "file", log_text.normalize_line_endings(F.col("content")).alias("text")
        )
        .select("file", F.inline(pairs))
        .withColumn("first_line", F.col("first_line").cast("bigint"))
    )


def assemble_records(
    lines: DataFrame, prefix: str = RECORD_PREFIX, block_bits: int = LINE_BLOCK_BITS
) -> DataFrame:
    """Assemble numbered lines, in any input order, into classified records with a ``line_count``.

    The text is shuffled once, by file and line block, so large files are distributed across tasks.
    Records contained in a single block are assembled there. Only the two fragments at each block's
    boundaries are shuffled again, to be merged with those of adjacent blocks.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tagged_lines = lines.select(
        "file",
        "line_no",
        "line",
        F.shiftright("line_no", block_bits).alias("block"),
        F.when(F.col("line").startswith(prefix), F.col("line_no")).alias("opens"),
    ).withColumns(
        {
            "opened": F.max("opens").over(running_window),
            "last_opened": F.max("opens").over(full_window),
        }
    )

    def build_fragments(df: DataFrame) -> DataFrame:
        return df.groupBy("file", "block", "opened").agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("line_count"),
            concat_ordered("line_no", "line").alias("record"),
        )

    is_interior = F.coalesce(F.col("opened") < F.col("last_opened"), F.lit(False))
    file_window = Window.partitionBy("file").orderBy("first_line")
    boundary_records = (
        build_fragments(tagged_lines.filter(~is_interior))
        .withColumn("opened", F.max("opened").over(file_window))
        .groupBy("file", "opened")
        .agg(
            F.min("first_line").alias("first_line"),
            F.sum("line_count").alias("line_count"),
            concat_ordered("first_line", "record").alias("record"),
        )
    )
    interior_records = build_fragments(tagged_lines.filter(is_interior)).drop("block")
    return classify(interior_records.unionByName(boundary_records).drop("opened"))


def classify(records: DataFrame) -> DataFrame:
    """Add each record's ``kind``: progress, error, warn or other."""
    return records.withColumn("kind", log_text.classify_record())


def of_kind(records: DataFrame, *kinds: str) -> DataFrame:
    """Filter records to the given kinds."""
    return records.filter(F.col("kind").isin(*kinds))


def number_records(records: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` within each file. Records are materialized to avoid reassembling them."""
    numbered = with_position(
        materialize(records),
        ["file"],
        "first_line",
        "record_no",
        LINE_NUMBER_BLOCK_BITS,
    )
    return numbered.withColumn("record_no", F.col("record_no") + 1)


def alert_feed(records: DataFrame, kind: str) -> DataFrame:
    """Return the full error or warn records, with a 0-based ``position`` within each file."""
    alerts = materialize(of_kind(records, kind).select("file", "first_line", "record"))
    numbered = with_position(
        alerts, ["file"], "first_line", block_bits=LINE_NUMBER_BLOCK_BITS
    )
    return numbered.select("file", "first_line", "position", "record")


def with_headers(records: DataFrame) -> DataFrame:
    """Add ``has_header`` and the header's time, level, logger, code line and message."""
    header = F.col("_header")
    return (
        with_column_evaluated_once(records, "_header", log_text.extract_header_line())
        .withColumns(
            {"has_header": header.isNotNull()} | log_text.parse_header_fields(header)
        )
        .drop("_header")
    )


def alert_digests(records: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Concatenate full error and warning records into one digest per kind and tumbling log-time window."""
    return join_alerts(windowed_alerts(records, window_seconds))


def windowed_alerts(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return errors and warnings that have a log time, adding the ``window_start`` of their tumbling window."""
    alerts = with_headers(of_kind(records, log_text.ERROR, log_text.WARN)).filter(
        F.col("log_time").isNotNull()
    )
    return alerts.withColumn(
        "window_start", period_start("log_time", window_seconds * SECOND)
    )


def join_alerts(alerts: DataFrame) -> DataFrame:
    """Count ``records`` per window and kind, and concatenate their text chronologically into a ``digest``."""
    sort_key = F.struct(F.unix_micros("log_time"), "file", "first_line")
    grouped = alerts.groupBy("window_start", "kind")
    return grouped.agg(
        F.count("*").alias("records"),
        concat_ordered(sort_key, "record").alias("digest"),
    )


def concat_ordered(sort_key: Column | str, text_col: str) -> Column:
    """Return an aggregate that concatenates ``text_col`` in ``sort_key`` order, separated by LF."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_key, text_col)))[text_col], "\n"
    )
