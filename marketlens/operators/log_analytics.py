"""Streaming query health metrics derived from logs.

Each function takes classified records. A query is identified by its ``file`` and its progress
report's ``id``, so queries that share a log file are aggregated separately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import log_text
from marketlens.functions.clock import HOUR, event_time, period_start, add_micros
from marketlens.operators import progress
from marketlens.operators.columns import compute_subtotals, summed_count
from marketlens.operators.joins import count_between
from marketlens.operators.log_records import of_kind, with_headers
from marketlens.operators.running import (
    LINE_NUMBER_BLOCK_BITS,
    RunningAggregator,
    previous,
    with_runs,
)
from marketlens.schemas import QUOTES
from marketlens.session import materialize

QUERY_KEY = ["file", "query_id"]


def level_rollup(records: DataFrame) -> DataFrame:
    """Count records, lines and alerts per UTC hour, level and logger, with rollup subtotals."""
    keys = ["hour", "level", "logger"]
    counts = {
        "records": F.count("*"),
        "lines": F.sum("line_count"),
        "errors": F.count_if(F.col("kind") == log_text.ERROR),
        "warnings": F.count_if(F.col("kind") == log_text.WARN),
    }
    base_counts = (
        with_headers(records)
        .withColumn("hour", period_start("log_time", HOUR))
        .filter(F.col("log_time").isNotNull())
        .groupBy(*keys)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    grouping_sets = {depth: keys[:depth] for depth in range(len(keys), -1, -1)}
    return compute_subtotals(
        base_counts, "depth", grouping_sets, *map(summed_count, counts)
    )


def exception_summary(records: DataFrame) -> DataFrame:
    """Summarize error records by outermost exception and root cause."""
    return (
        with_headers(of_kind(records, log_text.ERROR))
        .withColumn("chain", log_text.extract_exception_chain())
        .groupBy(
            F.get("chain", 0).alias("exception"),
            F.try_element_at("chain", F.lit(-1)).alias("root_cause"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file").alias("files"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )


def query_health(records: DataFrame) -> DataFrame:
    """Summarize runs, idle batches, throughput, batch duration and maximum lag per query.

    The 95th percentile is exact. It is computed from counts per distinct duration, which are
    pre-aggregated before the shuffle.
    """
    reports = _reports(
        records, "runId", "numInputRows", "durationMs", "sources"
    ).withColumns(
        {"ms": progress.duration(), "lag": progress.lag(progress.first_source())}
    )
    input_rows = F.col("numInputRows")
    duration_ms = F.col("ms")
    has_metrics = input_rows.isNotNull() & duration_ms.isNotNull()
    throughput = F.try_divide(
        1000.0 * F.sum(F.when(has_metrics, input_rows)),
        F.sum(F.when(has_metrics, duration_ms)),
    )
    return reports.groupBy(*QUERY_KEY).agg(
        F.count("*").alias("reports"),
        F.count_distinct("runId").alias("runs"),
        F.count_if(input_rows == 0).alias("idle_reports"),
        F.sum(input_rows).alias("input_rows"),
        F.avg(duration_ms).alias("mean_ms"),
        F.max(duration_ms).alias("max_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)")
        .cast("bigint")
        .alias("p95_ms"),
        throughput.alias("rows_per_second"),
        F.max("lag").alias("max_lag"),
    )


def summarize_phase_durations(records: DataFrame) -> DataFrame:
    """Summarize the time spent in each batch phase and its share of the total, per query."""
    query_total_ms = F.sum("total_ms").over(Window.partitionBy(*QUERY_KEY))
    return (
        progress.phase_durations(_reports(records, "durationMs"))
        .filter(F.col("phase") != progress.TOTAL_DURATION_KEY)
        .groupBy(*QUERY_KEY, "phase")
        .agg(
            F.count("*").alias("reports"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
        .withColumn("share", F.try_divide("total_ms", query_total_ms))
    )


def fit_duration_model(records: DataFrame) -> DataFrame:
    """Estimate overhead and capacity per query by least-squares regression of batch duration on input rows."""
    input_rows = F.col("numInputRows")
    duration_ms = F.col("ms")
    batches = (
        _reports(records, "numInputRows", "durationMs")
        .withColumn("ms", progress.duration())
        .filter(
            F.col("query_id").isNotNull() & (input_rows > 0) & duration_ms.isNotNull()
        )
    )
    # Detect a zero slope with exact arithmetic: a rounding error of 1e-17 would imply a huge capacity.
    exact_rows = input_rows.cast("decimal(19,0)")
    exact_ms = duration_ms.cast("decimal(19,0)")
    has_zero_slope = F.try_multiply(
        F.count("*"), F.try_sum(F.try_multiply(exact_rows, exact_ms))
    ) == (F.try_multiply(F.try_sum(exact_rows), F.try_sum(exact_ms)))
    can_fit = F.min(input_rows) < F.max(input_rows)
    slope = F.when(
        can_fit,
        F.when(has_zero_slope, 0.0).otherwise(F.regr_slope(duration_ms, input_rows)),
    )
    return batches.groupBy(*QUERY_KEY).agg(
        F.count("*").alias("batches"),
        F.when(can_fit, F.regr_intercept(duration_ms, input_rows)).alias("overhead_ms"),
        slope.alias("ms_per_row"),
        F.when(
            can_fit & (F.min(duration_ms) < F.max(duration_ms)),
            F.regr_r2(duration_ms, input_rows),
        ).alias("r2"),
        F.when(slope > 0, 1000 / slope).alias("capacity_rows_per_second"),
    )


def find_lag_episodes(records: DataFrame, lag_threshold: float = 0) -> DataFrame:
    """Find runs of consecutive reports with lag above the threshold, and whether the query recovered."""
    lags = materialize(
        _reports(records, "timestamp", "sources")
        .select(
            *QUERY_KEY,
            "first_line",
            event_time().alias("started_at"),
            progress.lag(progress.first_source()).alias("lag"),
        )
        .filter(F.col("query_id").isNotNull() & F.col("lag").isNotNull())
        .withColumn("behind", F.col("lag") > lag_threshold)
    )
    lagging_line = F.when(F.col("behind"), F.col("first_line"))
    return (
        with_runs(lags, QUERY_KEY, "first_line", "behind", LINE_NUMBER_BLOCK_BITS)
        .groupBy(*QUERY_KEY, "run")
        .agg(
            F.min(lagging_line).alias("first_line"),
            F.max(lagging_line).alias("last_line"),
            F.count(lagging_line).alias("reports"),
            F.max("lag").alias("peak_lag"),
            F.min_by("started_at", "first_line").alias("started_at"),
            F.bool_or(~F.col("behind")).alias("recovered"),
        )
        .drop("run")
    )


def find_offset_discontinuities(
    records: DataFrame, topic: str = QUOTES.raw_topic, partition: str = "0"
) -> DataFrame:
    """Find batches whose start offset differs from the previous end offset, after deduplicating reports."""
    dedup_keys = ["runId", "batchId", "timestamp"]
    offsets = {
        name: progress.offset(progress.first_source(), field, topic, partition)
        for name, field in (
            ("start_offset", "startOffset"),
            ("end_offset", "endOffset"),
        )
    }
    batches = materialize(
        _reports(records, *dedup_keys, "sources")
        .withColumns(offsets)
        .filter(F.col("query_id").isNotNull() & F.col("end_offset").isNotNull())
        .groupBy(*QUERY_KEY, *dedup_keys)
        .agg(
            F.min("first_line").alias("first_line"),
            *(F.min_by(name, "first_line").alias(name) for name in offsets),
        )
        .drop("batchId", "timestamp")
    )
    previous_batch = {"earlier": previous(F.struct("end_offset", "runId"))}
    offset_gap = F.col("start_offset") - F.col("earlier.end_offset")
    return (
        RunningAggregator(
            QUERY_KEY, "first_line", previous_batch, LINE_NUMBER_BLOCK_BITS
        )
        .attach(batches)
        .filter(offset_gap != 0)
        .select(
            "file",
            "first_line",
            "query_id",
            F.col("earlier.end_offset").alias("previous_end"),
            "start_offset",
            F.when(offset_gap > 0, "skipped").otherwise("replayed").alias("finding"),
            F.abs(offset_gap).alias("messages"),
            (~F.col("runId").eqNullSafe(F.col("earlier.runId"))).alias("restarted"),
        )
    )


def count_alerts_per_batch(records: DataFrame) -> DataFrame:
    """Count the errors and warnings logged to the same file while each batch was running."""
    kind = F.col("kind")
    relevant_records = of_kind(
        records, log_text.PROGRESS, log_text.ERROR, log_text.WARN
    )
    alert_header = F.when(kind != log_text.PROGRESS, log_text.extract_header_line())
    events = materialize(
        progress.with_report(relevant_records, ["id", "timestamp", "durationMs"])
        .select("file", "first_line", "kind", "record", "report.*")
        .select(
            "file",
            "first_line",
            "kind",
            F.col("id").alias("query_id"),
            event_time().alias("batch_start"),
            progress.duration().alias("duration_ms"),
            log_text.log_time(alert_header).alias("log_time"),
        )
    )
    batches = (
        events.drop("kind", "log_time")
        .dropna(subset=["batch_start", "duration_ms"])
        .withColumn("batch_end", add_micros("batch_start", F.col("duration_ms") * 1000))
    )
    alerts = events.filter(F.col("log_time").isNotNull())
    conditions = {"errors": kind == log_text.ERROR, "warnings": kind == log_text.WARN}
    span = ("batch_start", "batch_end")
    return count_between(batches, alerts, ["file"], span, "log_time", conditions).drop(
        "batch_end"
    )


def _reports(records: DataFrame, *fields: str) -> DataFrame:
    return progress.parse_reports(records, ["id", *fields]).withColumnRenamed(
        "id", "query_id"
    )
