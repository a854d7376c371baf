"""Batch jobs that write captured data to an archive, a table or a topic and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.operators import payloads
from marketlens.operators.quotes import enrich
from marketlens.schemas import ENRICHED_QUOTE, OHLCV, QUOTES
from marketlens.session import materialize, new_run_folder, new_table_name
from marketlens.sources.archive import bar_archive, quote_archive
from marketlens.sources.bar_tables import BarHistory, CandleTable
from marketlens.sources.captures import get_captured_topic, split_into_batches, load
from marketlens.sources.topics import FolderTopic
from marketlens.streaming.relays import backfill


def quote_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored quotes and publish each one as a JSON message."""
    topic = FolderTopic(new_run_folder(spark, "quote-publish"), QUOTES.processed_topic)
    topic.publish(
        payloads.encode(enrich(load(spark, data_dir, "quote_ticks")), ENRICHED_QUOTE)
    )
    payload_keys = F.array_join(F.sort_array(F.json_object_keys("payload")), ",")
    messages_df = topic.read(spark).select(
        "seq", F.col("value").cast("string").alias("payload")
    )
    return messages_df.withColumn("payload_keys", payload_keys)


def archive_symbol_slice(
    spark: SparkSession, data_dir: str, symbol: str = "ZORVAX"
) -> DataFrame:
    """Archive all quotes partitioned by symbol, then read one symbol's history from its partition."""
    archive = quote_archive(new_run_folder(spark, "quote-archive"))
    archive.append(enrich(load(spark, data_dir, "quote_ticks")))
    return archive.read_symbol(spark, symbol).drop("received_at")


def quote_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quote archive from the raw topic twice and return daily statistics per symbol."""
    archive = quote_archive(new_run_folder(spark, "quote-backfill"))
    for _ in range(2):
        backfill(spark, get_captured_topic(data_dir, QUOTES), QUOTES, archive)
    return (
        archive.read(spark)
        .groupBy("symbol", to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("quotes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.avg("bid_ask_spread").alias("mean_spread"),
            F.avg("order_imbalance").alias("mean_imbalance"),
        )
    )


def archive_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all quotes and return the row count and seq range per symbol and day, using only the index."""
    archive = quote_archive(new_run_folder(spark, "quote-index"))
    archive.append(enrich(load(spark, data_dir, "quote_ticks")))
    seq_bounds = (
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return (
        archive.entries(spark)
        .groupBy("symbol", "day")
        .agg(F.sum("rows").alias("quotes"), *seq_bounds)
    )


def bar_archive_compaction(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Archive bars in batches like the streaming job, compact in place, and return row and file counts per symbol."""
    archive = bar_archive(new_run_folder(spark, "bar-compaction"))
    for batch_id, batch_df in enumerate(
        split_into_batches(load(spark, data_dir, "minute_bars"), F.col("seq"), appends)
    ):
        archive.append_batch(batch_df, batch_id)
    before_df = archive.inventory(spark).select(
        "symbol", F.col("files").alias("files_before")
    )
    archive.compact(spark)

    aggregates = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "total_volume": F.sum("volume"),
    }
    after_df = archive.inventory(
        spark, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return after_df.join(before_df, "symbol").select(
        "symbol",
        F.col("rows").alias("bars"),
        *aggregates,
        "files_before",
        F.col("files").alias("files_after")
    )


def bar_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bar history, then append the topic's bars, continuing the row numbering."""
    history = BarHistory(new_run_folder(spark, "bar-history"))
    history.append(load(spark, data_dir, "minute_bars"), origin="stored")
    history.append(
        materialize(payloads.decode_bars(load(spark, data_dir, "bar_topic"))),
        origin="new",
    )
    return history.declare(spark, new_table_name("bar_history"))


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one bar per symbol and minute, then upsert the topic's new and revised bars."""
    table = CandleTable(new_run_folder(spark, "bar-upsert"))
    table.create(load(spark, data_dir, "minute_bars"))
    table.merge(payloads.decode_bars(load(spark, data_dir, "bar_topic")))
    return table.read(spark).select("symbol", "minute", *OHLCV, "action")
