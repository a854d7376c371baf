"""Extract streaming progress reports from log records and flatten them into metric tables.

All transformations are row-wise and support batch and streaming DataFrames. Reported values are
copied rather than recomputed, and fields missing from a report are null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import documents, log_text
from marketlens.operators.columns import with_column_evaluated_once
from marketlens.operators.log_records import of_kind
from marketlens.schemas import QUOTES, ddl

# Field names used in Structured Streaming progress reports.
THROUGHPUT = {
    "numInputRows": "bigint",
    "inputRowsPerSecond": "double",
    "processedRowsPerSecond": "double",
}
TOTAL_DURATION_KEY = "triggerExecution"
DURATION_KEYS = (
    "addBatch",
    "commitOffsets",
    "getBatch",
    "latestOffset",
    "queryPlanning",
    TOTAL_DURATION_KEY,
    "walCommit",
)
OFFSETS = ("startOffset", "endOffset", "latestOffset")
LAGS = ("avgOffsetsBehindLatest", "maxOffsetsBehindLatest", "minOffsetsBehindLatest")

# The offset schema depends on the source, so offsets stay variants until they are extracted.
_SOURCE = (
    {"description": "string"}
    | dict.fromkeys(OFFSETS, "variant")
    | THROUGHPUT
    | {"metrics": "map<string,string>"}
)
REPORT = (
    {"id": "string", "runId": "string", "batchId": "bigint", "timestamp": "string"}
    | THROUGHPUT
    | {"durationMs": "map<string,variant>", "sources": f"array<struct<{ddl(_SOURCE)}>>"}
)

RECORD_KEY = {"file": "string", "first_line": "bigint"}
BATCH_METRICS = (
    RECORD_KEY
    | {"timestamp": "string"}
    | THROUGHPUT
    | {f"duration_{phase}": "bigint" for phase in DURATION_KEYS}
)
SOURCE_METRICS = (
    RECORD_KEY
    | {"description": "string"}
    | dict.fromkeys(OFFSETS, "bigint")
    | THROUGHPUT
    | dict.fromkeys(LAGS, "double")
)

_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def with_report(records: DataFrame, fields: Iterable[str] = REPORT) -> DataFrame:
    """Add a ``report`` struct parsed from the JSON starting at a progress record's first brace.

    The struct is null if the JSON is malformed. Pass a subset of ``fields`` to skip parsing the rest.
    """
    brace_pos = F.instr("record", "{")
    json_text = F.when(
        (F.col("kind") == log_text.PROGRESS) & (brace_pos > 0),
        F.substr("record", brace_pos),
    )
    report = documents.parse_leading_object(
        json_text, {name: REPORT[name] for name in fields}
    )
    return with_column_evaluated_once(records, "report", report)


def unpack_reports(records: DataFrame) -> DataFrame:
    """Flatten the ``report`` struct added by ``with_report``, dropping records without one."""
    return records.filter(F.col("report").isNotNull()).select(*RECORD_KEY, "report.*")


def parse_reports(records: DataFrame, fields: Iterable[str] = REPORT) -> DataFrame:
    """Return one row per valid report, with the record key and the requested ``fields``."""
    return unpack_reports(with_report(of_kind(records, log_text.PROGRESS), fields))


def duration(phase: str = TOTAL_DURATION_KEY) -> Column:
    """Return the reported duration of a phase in milliseconds."""
    return documents.cast_json_value(
        F.try_element_at("durationMs", F.lit(phase)), "bigint"
    )


def first_source() -> Column:
    """Return a report's first source, or null if it has none."""
    return F.get("sources", 0)


def offset(source: Column, name: str, topic: str, partition: str) -> Column:
    """Extract one of a source's ``OFFSETS`` for a topic and partition."""
    topic_offsets = F.try_element_at(documents.members(source[name]), F.lit(topic))
    value = F.try_element_at(documents.members(topic_offsets), F.lit(partition))
    return documents.cast_json_value(value, "bigint")


def lag(source: Column, name: str = "maxOffsetsBehindLatest") -> Column:
    """Cast one of a source's ``LAGS`` from string to double, returning null if it is not numeric."""
    text = F.try_element_at(source["metrics"], F.lit(name))
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def batch_metrics(reports: DataFrame) -> DataFrame:
    """Return the input row count, rates and phase durations for each report."""
    durations = {f"duration_{phase}": duration(phase) for phase in DURATION_KEYS}
    return reports.withColumns(durations).select(*BATCH_METRICS)


def source_metrics(
    reports: DataFrame,
    topic: str = QUOTES.raw_topic,
    partition: str = "0",
    every_source: bool = False,
) -> DataFrame:
    """Return offsets, rates and lag for each report's first source.

    If ``every_source`` is set, return one row per source, indexed by ``source_pos``.
    """
    source, key_cols = first_source(), list(RECORD_KEY)
    if every_source:
        reports = reports.select(
            *key_cols, F.posexplode_outer("sources").alias("source_pos", "source")
        )
        source, key_cols = F.col("source"), [*key_cols, "source_pos"]
    return reports.select(
        *key_cols,
        source["description"].alias("description"),
        *(offset(source, name, topic, partition).alias(name) for name in OFFSETS),
        *(source[name].alias(name) for name in THROUGHPUT),
        *(lag(source, name).alias(name) for name in LAGS),
    )


def all_offsets(reports: DataFrame) -> DataFrame:
    """Return offsets, consumed message count and backlog for every source, topic and partition."""

    def explode_distinct_keys(map_cols: list[Column]) -> Column:
        key_arrays = F.array_compact(F.array(*map(F.map_keys, map_cols)))
        return F.explode(F.array_distinct(F.flatten(key_arrays)))

    names = ["start_offset", "end_offset", "latest_offset"]
    start, end, latest = offset_cols = [F.col(name) for name in names]
    by_topic = [documents.members(F.col("source")[name]) for name in OFFSETS]
    by_partition = [
        documents.members(F.try_element_at(name, "topic")) for name in names
    ]
    values = [
        documents.cast_json_value(F.try_element_at(name, "partition_id"), "bigint")
        for name in names
    ]
    return (
        reports.select(
            *RECORD_KEY, F.posexplode("sources").alias("source_pos", "source")
        )
        .withColumns(dict(zip(names, by_topic)))
        .withColumn("topic", explode_distinct_keys(offset_cols))
        .withColumns(dict(zip(names, by_partition)))
        .withColumn("partition_id", explode_distinct_keys(offset_cols))
        .withColumns(dict(zip(names, values)))
        .select(*RECORD_KEY, "source_pos", "topic", "partition_id", *names)
        .withColumns({"consumed": end - start, "backlog": latest - end})
    )


def phase_durations(reports: DataFrame) -> DataFrame:
    """Explode ``durationMs`` into ``phase`` and ``ms`` columns, dropping null durations."""
    return (
        reports.select("*", F.explode("durationMs").alias("phase", "ms"))
        .withColumn("ms", documents.cast_json_value(F.col("ms"), "bigint"))
        .filter(F.col("ms").isNotNull())
    )
