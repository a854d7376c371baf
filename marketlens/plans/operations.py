"""Operational jobs that run over captured data: monitoring, exports, replays and alerts."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.columns import union_all
from marketlens.operators.incidents import find_incidents
from marketlens.operators.payloads import decode_bars, decode_quotes
from marketlens.schemas import (
    BARS,
    ENRICHED_QUOTE,
    KINDS,
    LOG_LINE,
    OHLCV,
    QUOTE_MEASURES,
    QUOTES,
)
from marketlens.session import new_run_folder, new_table_name, side_by_side
from marketlens.sources.captures import get_captured_topic, split_into_batches, load
from marketlens.sources.exports import ArchiveExport
from marketlens.sources.files import stream_files
from marketlens.sources.live import BATCH
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import aggregates
from marketlens.streaming.alerts import AlertDispatcher
from marketlens.streaming.bar_quote_join import BarQuoteJoin
from marketlens.streaming.job import ONCE, Job, start_job_group
from marketlens.streaming.metrics import JobMetrics
from marketlens.streaming.paths import MarketPath
from marketlens.streaming.replays import IncidentTable


def quote_job_self_monitor(
    spark: SparkSession, data_dir: str, batches: int = 8
) -> DataFrame:
    """Run the quote job over a backlog in micro-batches and return its metrics per sink and batch."""
    run_dir = new_run_folder(spark, "quote-self-monitor")
    pipeline = MarketPath(spark, QUOTES, run_dir, get_captured_topic(data_dir, QUOTES))
    metrics = JobMetrics(spark, run_dir)
    pipeline.start_relay(
        replace(ONCE, step_messages=_compute_batch_size(spark, pipeline.raw, batches)),
        metrics,
    ).wait()
    return metrics.batches().select(
        "sink",
        "batch_no",
        "first_seq",
        "last_seq",
        "numInputRows",
        "written_rows",
        F.col("faulty_messages").alias("missing_quotes"),
        "messages_behind",
        "duration_triggerExecution",
    )


def vwap_catchup_job(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Process a raw bar backlog in micro-batches and return each symbol's VWAP after every batch that updates it."""
    run_dir = new_run_folder(spark, "vwap-catchup")
    topic = get_captured_topic(data_dir, BARS)
    vwap = aggregates.symbol_vwap()
    vwap.follow(
        spark,
        topic,
        decode_bars,
        run_dir,
        replace(ONCE, step_messages=_compute_batch_size(spark, topic, steps)),
    ).wait()
    versions_df = vwap.versions(spark, run_dir)
    return versions_df.select(
        F.col(BATCH).alias("step"), "symbol", "price_volume_sum", "total_volume", "vwap"
    )


def bar_quote_catchup_job(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Process both raw topic backlogs in bounded micro-batches, joining each bar to the quotes in its minute."""
    bar_topic, quote_topic = (
        get_captured_topic(data_dir, kind) for kind in (BARS, QUOTES)
    )
    join = BarQuoteJoin(spark, new_run_folder(spark, "bar-quote-catchup"))
    batch_size = max(
        _compute_batch_size(spark, topic, steps) for topic in (bar_topic, quote_topic)
    )
    join.follow(bar_topic, quote_topic, replace(ONCE, step_messages=batch_size)).wait()
    return join.table.read()


def live_market_overview(
    spark: SparkSession, data_dir: str, steps: int = 2
) -> DataFrame:
    """Incrementally update three named tables and join them to return each symbol's state, VWAP and latest quote."""
    run_dir = new_run_folder(spark, "market-overview")
    table_specs = {
        new_table_name("symbol_state"): (aggregates.symbol_state(), BARS, decode_bars),
        new_table_name("symbol_vwap"): (aggregates.symbol_vwap(), BARS, decode_bars),
        new_table_name("latest_quotes"): (
            aggregates.latest_quotes(),
            QUOTES,
            decode_quotes,
        ),
    }

    def start_table_job(name: str) -> Job:
        table, kind, decode = table_specs[name]
        topic = get_captured_topic(data_dir, kind)
        options = replace(ONCE, step_messages=_compute_batch_size(spark, topic, steps))
        return table.follow(spark, topic, decode, f"{run_dir}/{name}", options, name)

    start_job_group(*(partial(start_table_job, name) for name in table_specs)).wait()
    state_df, vwap_df, latest_quotes_df = map(spark.table, table_specs)
    overview_df = state_df.join(vwap_df, "symbol", "left").join(
        latest_quotes_df, "symbol", "full"
    )
    quote_cols = (
        F.col("event_time").alias("quoted_at"),
        "bid_price",
        "ask_price",
        *QUOTE_MEASURES,
    )
    return overview_df.select(
        "symbol", "valid_bars", "max_volume", "total_volume", "vwap", *quote_cols
    )


def archive_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both archives midway through their streams, then compact them and refresh the exports at the end.

    Returns the rows of all exported files, read independently of the archives.
    """
    run_dir = new_run_folder(spark, "archive-export")
    pipelines = [MarketPath(spark, kind, f"{run_dir}/{kind.name}") for kind in KINDS]
    exports = {
        kind.name: ArchiveExport(
            spark,
            pipeline.archive,
            f"{run_dir}/export",
            kind.name,
            new_table_name(f"{kind.name}s"),
        )
        for kind, pipeline in zip(KINDS, pipelines)
    }
    batches_by_kind = [
        split_into_batches(
            get_captured_topic(data_dir, kind).read(spark), F.col("seq"), 2
        )
        for kind in KINDS
    ]

    def refresh_export(export: ArchiveExport, is_last_batch: bool) -> None:
        if is_last_batch:
            export.archive.compact(spark)
        export.refresh()

    for is_last_batch, batch_dfs in zip((False, True), zip(*batches_by_kind)):
        side_by_side(
            spark,
            *(
                partial(pipeline.raw.publish, batch_df)
                for pipeline, batch_df in zip(pipelines, batch_dfs)
            ),
        )
        start_job_group(
            *(
                lambda pipeline=pipeline: pipeline.start_relay(ONCE)
                for pipeline in pipelines
            )
        ).wait()
        side_by_side(
            spark,
            *(
                partial(refresh_export, export, is_last_batch)
                for export in exports.values()
            ),
        )
    exported_df = union_all(
        export.read().withColumn("kind", F.lit(name))
        for name, export in exports.items()
    )
    return exported_df.select(
        *dict.fromkeys(
            ["kind", "seq", "day", "symbol", "timestamp", *ENRICHED_QUOTE, *OHLCV]
        )
    )


def quote_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where over 10% of raw quotes per minute were incomplete, with quality metrics for each."""
    return find_incidents(decode_quotes(load(spark, data_dir, "quote_topic")))


def incident_replay_job(
    spark: SparkSession, data_dir: str, sends: int = 3
) -> DataFrame:
    """Detect quote quality incidents and replay only those time ranges from both raw topics into a table."""
    run_dir = new_run_folder(spark, "incident-replay")
    topics = [
        FolderTopic(f"{run_dir}/{kind.raw_topic}", kind.raw_topic) for kind in KINDS
    ]
    for topic, kind in zip(topics, KINDS):
        for batch_df in split_into_batches(
            get_captured_topic(data_dir, kind).read(spark), F.col("seq"), sends
        ):
            topic.publish(batch_df)
    incidents = IncidentTable(spark, f"{run_dir}/incidents")
    incidents.investigate(
        *topics, batch_messages=_compute_batch_size(spark, topics[0], sends)
    )
    time_range_cols = (
        F.col("since").alias("incident_start"),
        F.col("until").alias("incident_end"),
    )
    return incidents.table.read().select(
        "kind",
        "seq",
        *time_range_cols,
        "position",
        "symbol",
        "timestamp",
        "is_complete",
    )


def alert_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch each log's alerts exactly once across a restart, in per-second digests or individually if late."""
    run_dir = new_run_folder(spark, "alert-dispatch")
    table_names = {
        "digest": new_table_name("alert_digests"),
        "late": new_table_name("late_alerts"),
    }
    for batch_df in split_into_batches(
        load(spark, data_dir, "log_lines"), F.col("line_no"), 2
    ):
        batch_df.write.mode("append").parquet(f"{run_dir}/lines")
        dispatcher = AlertDispatcher(
            spark,
            f"{run_dir}/alerts",
            digests_name=table_names["digest"],
            late_name=table_names["late"],
        )
        dispatcher.start(stream_files(spark, f"{run_dir}/lines", LOG_LINE), ONCE).wait()
    dispatcher.finish()
    return union_all(
        spark.table(name).select(F.lit(sink).alias("sink"), "*")
        for sink, name in table_names.items()
    )


def _compute_batch_size(spark: SparkSession, topic: FolderTopic, parts: int) -> int:
    return max(math.ceil(topic.read(spark).count() / parts), 1)
