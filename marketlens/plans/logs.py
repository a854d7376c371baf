"""Queries over stored job logs."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.log_text import ERROR, WARN
from marketlens.operators import log_analytics, progress, sketches
from marketlens.operators import log_records as records
from marketlens.sources.captures import load


def log_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split whole log files into numbered lines."""
    return records.split_lines(load(spark, data_dir, "log_files"))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log lines into classified multi-line records, numbered per file."""
    numbered_df = records.number_records(_load_records(spark, data_dir))
    return numbered_df.select(
        "file", "first_line", "record_no", "line_count", "kind", "record"
    )


def log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, level, logger, code line and message from each record's header."""
    return records.with_headers(_load_records(spark, data_dir)).drop(
        "line_count", "kind", "record"
    )


def error_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error records with their full stack traces."""
    return records.alert_feed(_load_records(spark, data_dir), ERROR)


def warn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning records with their continuation lines."""
    return records.alert_feed(_load_records(spark, data_dir), WARN)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate error and warning digests for each one-second window of the stored logs."""
    return records.alert_digests(_load_records(spark, data_dir))


def parse_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query ID, run ID, batch ID and timestamp from each valid progress report."""
    id_fields = ["id", "runId", "batchId", "timestamp"]
    return progress.parse_reports(_load_records(spark, data_dir), id_fields)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, rates and phase durations of each reported batch."""
    fields = ["timestamp", *progress.THROUGHPUT, "durationMs"]
    return progress.batch_metrics(
        progress.parse_reports(_load_records(spark, data_dir), fields)
    )


def source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets, rates and lag of the first source in each progress report."""
    return progress.source_metrics(
        progress.parse_reports(_load_records(spark, data_dir), ["sources"])
    )


def source_offsets_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offsets, messages consumed and backlog for every source, topic and partition."""
    return progress.all_offsets(
        progress.parse_reports(_load_records(spark, data_dir), ["sources"])
    )


def log_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, lines and alerts by hour, level and logger, with subtotals."""
    return log_analytics.level_rollup(_load_records(spark, data_dir))


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize error records by outermost exception and root cause."""
    return log_analytics.exception_summary(_load_records(spark, data_dir))


def query_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput, batch duration, lag and restarts per streaming query."""
    return log_analytics.query_health(_load_records(spark, data_dir))


def batch_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each query's batch duration by phase."""
    return log_analytics.summarize_phase_durations(_load_records(spark, data_dir))


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's fixed overhead and capacity by regressing batch duration on input rows."""
    return log_analytics.fit_duration_model(_load_records(spark, data_dir))


def consumer_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's periods of consumer lag and flag whether it recovered."""
    return log_analytics.find_lag_episodes(_load_records(spark, data_dir))


def offset_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets that a query skipped or reprocessed, typically around restarts."""
    return log_analytics.find_offset_discontinuities(_load_records(spark, data_dir))


def batch_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors and warnings logged while each batch ran."""
    return log_analytics.count_alerts_per_batch(_load_records(spark, data_dir))


def batch_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail durations of each batch phase across all logs."""
    reports_df = progress.parse_reports(
        _load_records(spark, data_dir), ["timestamp", "durationMs"]
    )
    return sketches.phase_quantiles(reports_df)


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.assemble_records(load(spark, data_dir, "log_lines"))
