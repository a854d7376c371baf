"""Queries that run a streaming job to completion over captured data and return its output."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.log_text import ERROR, PROGRESS, WARN
from marketlens.operators import payloads
from marketlens.operators.columns import union_all
from marketlens.operators.progress import RECORD_KEY
from marketlens.schemas import (
    BAR,
    BAR_TRENDS,
    BARS,
    KINDS,
    OHLCV,
    QUOTE_MEASURES,
    QUOTES,
    MessageKind,
)
from marketlens.session import new_run_folder
from marketlens.sources.archive import trend_archive
from marketlens.sources.captures import (
    FrameSource,
    get_captured_topic,
    split_into_batches,
    load,
    table_path,
)
from marketlens.sources.log_folder import LogFolder
from marketlens.sources.topics import FolderTopic
from marketlens.streaming.boards import BarBoard, QuoteBoard
from marketlens.streaming.ingest import start_ingest
from marketlens.streaming.job import ONCE, Job, start_job_group
from marketlens.streaming.logs import LogMonitor
from marketlens.streaming.paths import MarketPath
from marketlens.streaming.trends import start_bar_analytics


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed frames into the two raw topics and return one row per published message."""
    folder = new_run_folder(spark, "ingest")
    topics = [
        FolderTopic(f"{folder}/{kind.raw_topic}", kind.raw_topic) for kind in KINDS
    ]
    start_ingest(spark, _frames(data_dir), *topics, f"{folder}/checkpoint", ONCE).wait()
    fields = QUOTES.normalized_fields | {"random": "int"} | OHLCV
    published = union_all(topic.read(spark) for topic in topics)
    return payloads.decode(published, fields).select("seq", "topic", *fields)


def quote_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, enrich, archive and republish the raw quotes; return one row per sink and quote."""
    return _relay(spark, data_dir, QUOTES)


def bar_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, archive and republish the raw bars; return one row per sink and bar."""
    return _relay(spark, data_dir, BARS)


def quote_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote dashboard job and return each message's status, chart point and running DQI."""
    board = QuoteBoard(spark, new_run_folder(spark, "quote-board"))
    board.start(get_captured_topic(data_dir, QUOTES), ONCE).wait()
    chart_columns = [
        F.when(F.col("status") == "complete", F.col(name)).alias(name)
        for name in ("position", "timestamp", "bid_price", "ask_price", *QUOTE_MEASURES)
    ]
    return board.messages().select(
        "seq", "status", *chart_columns, "total_quotes", "missing_quotes", "dqi"
    )


def bar_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar dashboard job and return each message's status and position in its symbol's history."""
    board = BarBoard(spark, new_run_folder(spark, "bar-board"))
    board.start(get_captured_topic(data_dir, BARS), ONCE).wait()
    history_columns = ("new_symbol", "position", "max_volume", "volume_axis_max")
    return board.messages().select("seq", "status", *BAR, *history_columns)


def dashboard_catchup_job(
    spark: SparkSession, data_dir: str, steps: int = 4
) -> DataFrame:
    """Relay both raw topics, then consume each processed backlog in arrival order in up to `steps` batches."""
    folder = new_run_folder(spark, "dashboard-catchup")
    quotes, bars = (
        MarketPath(spark, k, f"{folder}/{k.name}", raw=get_captured_topic(data_dir, k))
        for k in KINDS
    )
    start_job_group(
        lambda: quotes.start_relay(ONCE), lambda: bars.start_relay(ONCE)
    ).wait()

    def start_catchup(pipeline: MarketPath) -> Job:
        batch_size = max(math.ceil(pipeline.processed.read(spark).count() / steps), 1)
        return pipeline.board.start(
            pipeline.processed, replace(ONCE, step_messages=batch_size)
        )

    start_job_group(lambda: start_catchup(quotes), lambda: start_catchup(bars)).wait()
    messages = union_all(
        p.board.messages_by_step().withColumn("kind", F.lit(p.kind.name))
        for p in (quotes, bars)
    )
    accepted = F.col("status").isin("complete", "valid").alias("accepted")
    batch_no = F.col("step").alias("batch_no")
    return messages.select(
        "kind", "seq", "symbol", batch_no, accepted, "position", "dqi", "max_volume"
    )


def feed_to_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote pipeline end to end and return each dashboard quote, flagged if it was archived."""
    pipeline = _run_path(spark, data_dir, QUOTES)
    archived = pipeline.archive.read(spark).select(
        "seq", F.lit(True).alias("in_archive")
    )
    return (
        pipeline.board.messages()
        .join(archived, "seq", "left")
        .select(
            "seq",
            "symbol",
            "timestamp",
            "bid_price",
            "ask_price",
            *QUOTE_MEASURES,
            (F.col("status") == "complete").alias("is_complete"),
            "dqi",
            F.col("in_archive").isNotNull().alias("is_archived"),
        )
    )


def feed_to_bar_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar pipeline end to end and return each symbol's dashboard state and archived row count."""
    pipeline = _run_path(spark, data_dir, BARS)
    archived_counts = pipeline.archive.read(spark).groupBy("symbol").count()
    return (
        pipeline.board.symbols()
        .join(archived_counts, "symbol", "left")
        .select(
            "symbol",
            "first_seq",
            F.coalesce("count", F.lit(0)).alias("archived_bars"),
            "valid_bars",
            "rejected_bars",
            "max_volume",
            "last_close",
        )
    )


def bar_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar job with running VWAP and percentage change, and return the archived bars."""
    folder = new_run_folder(spark, "bar-analytics")
    archive = trend_archive(f"{folder}/archive")
    processed_topic = FolderTopic(f"{folder}/processed", BARS.processed_topic)
    source = get_captured_topic(data_dir, BARS)
    start_bar_analytics(
        spark, source, archive, processed_topic, f"{folder}/checkpoint", ONCE
    ).wait()
    return archive.read(spark).select(
        "seq", "symbol", "timestamp", "close_price", "volume", *BAR_TRENDS
    )


def market_jobs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: stop the quote and bar jobs halfway, publish the remaining input, and restart.

    Returns the published and archived counts per kind and symbol.
    """
    folder = new_run_folder(spark, "market-restart")
    pipelines = [MarketPath(spark, kind, f"{folder}/{kind.name}") for kind in KINDS]
    batches_per_kind = [
        split_into_batches(
            get_captured_topic(data_dir, kind).read(spark), F.col("seq"), 2
        )
        for kind in KINDS
    ]
    for batches in zip(*batches_per_kind):
        for pipeline, batch in zip(pipelines, batches):
            pipeline.raw.publish(batch)
        with start_job_group(*(pipeline.start_relay for pipeline in pipelines)) as job:
            job.catch_up()
    return union_all(_build_delivery_report(spark, pipeline) for pipeline in pipelines)


def log_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log monitor and return one row per progress report, error and warning in its four tables."""
    monitor = LogMonitor(spark, new_run_folder(spark, "log-monitor"))
    monitor.start(LogFolder(table_path(data_dir, "log_files"), "parquet"), ONCE).wait()
    batch_columns = ["timestamp", "numInputRows", "duration_triggerExecution"]
    source_columns = ["endOffset", "maxOffsetsBehindLatest"]
    reports = (
        monitor.batches.read()
        .select(*RECORD_KEY, *batch_columns)
        .join(
            monitor.sources.read().select(*RECORD_KEY, *source_columns),
            list(RECORD_KEY),
        )
    )
    records = _union_by_kind(reports, monitor)
    return records.select(
        *RECORD_KEY, "kind", "record", *batch_columns, *source_columns
    )


def log_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: stop the log monitor halfway, add the remaining log files, and restart.

    Returns the number of stored progress reports, errors and warnings per file.
    """
    folder = new_run_folder(spark, "log-restart")
    logs = LogFolder(f"{folder}/logs", "parquet")
    for batch in split_into_batches(
        load(spark, data_dir, "log_files"), F.unix_micros("closed_at"), 2
    ):
        batch.write.mode("append").parquet(logs.path)
        monitor = LogMonitor(spark, f"{folder}/monitor")
        with monitor.start(logs) as job:
            job.catch_up()
    kind_by_column = {"reports": PROGRESS, "errors": ERROR, "warnings": WARN}
    return (
        _union_by_kind(monitor.batches.read(), monitor)
        .groupBy("file")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in kind_by_column.items()
            )
        )
    )


def _frames(data_dir: str) -> FrameSource:
    return FrameSource(table_path(data_dir, "feed_frames"))


def _run_path(spark: SparkSession, data_dir: str, kind: MessageKind) -> MarketPath:
    pipeline = MarketPath(spark, kind, new_run_folder(spark, f"{kind.name}-path"))
    pipeline.start(_frames(data_dir), ONCE).wait()
    return pipeline


def _relay(spark: SparkSession, data_dir: str, kind: MessageKind) -> DataFrame:
    folder = new_run_folder(spark, f"{kind.name}-relay")
    pipeline = MarketPath(spark, kind, folder, raw=get_captured_topic(data_dir, kind))
    pipeline.start_relay(ONCE).wait()
    fields = pipeline.archive.fields
    outputs = {
        "archive": pipeline.archive.read(spark),
        "topic": payloads.decode(pipeline.processed.read(spark), fields),
    }
    return union_all(
        df.select(F.lit(sink).alias("sink"), "seq", *fields)
        for sink, df in outputs.items()
    )


def _build_delivery_report(spark: SparkSession, path: MarketPath) -> DataFrame:
    decoded = payloads.decode(path.processed.read(spark), {"symbol": "string"})
    published = decoded.select("symbol", "seq").distinct()
    archived = path.archive.read(spark).select("symbol", F.lit(True).alias("archived"))
    return (
        union_all([published, archived])
        .groupBy(F.lit(path.kind.name).alias("kind"), "symbol")
        .agg(
            F.count("seq").alias("published_messages"),
            F.count("archived").alias("archived_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _union_by_kind(reports: DataFrame, monitor: LogMonitor) -> DataFrame:
    tables = {
        PROGRESS: reports,
        ERROR: monitor.errors.read(),
        WARN: monitor.warnings.read(),
    }
    return union_all(df.withColumn("kind", F.lit(kind)) for kind, df in tables.items())
