"""Queries over captured feed frames, raw topic payloads and watchlists."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.documents import OBJECT
from marketlens.functions.market import random_tag
from marketlens.operators import frames, payloads, subscriptions
from marketlens.operators.columns import union_all
from marketlens.schemas import BARS, KINDS, QUOTES, MessageKind
from marketlens.session import new_run_folder
from marketlens.sources.captures import load


def frame_messages_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed frames into one row per element, with its message type, symbol and timestamp."""
    return frames.explode_frames(load(spark, data_dir, "feed_frames")).select(
        "seq",
        "pos",
        F.col("message").isNotNull().alias("is_object"),
        frames.get_message_field(frames.TYPE_KEY).alias("message_type"),
        frames.get_message_field(frames.SYMBOL_KEY).alias("symbol"),
        frames.get_message_field(frames.TIME_KEY).alias("timestamp"),
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each frame's first message as a quote or a bar, dropping other types."""
    first_messages = frames.explode_frames(
        load(spark, data_dir, "feed_frames"), first_only=True
    )
    return frames.route(first_messages).select("seq", "kind", "symbol", "timestamp")


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that are first in their frame, typed and tagged as the ingest job would publish them."""
    quotes = _messages(spark, data_dir, QUOTES, first_only=True)
    return quotes.drop("pos").withColumn("random", random_tag())


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that are first in their frame as typed rows."""
    return _messages(spark, data_dir, BARS, first_only=True).drop("pos")


def feed_quotes_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes as typed rows, regardless of their position in the frame."""
    return _messages(spark, data_dir, QUOTES)


def feed_bars_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars as typed rows, regardless of their position in the frame."""
    return _messages(spark, data_dir, BARS)


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unpublishable frames and their rejection reasons to a quarantine table and return it."""
    rejects = frames.find_rejected_frames(load(spark, data_dir, "feed_frames"))
    quarantine_path = new_run_folder(spark, "frame-quarantine")
    rejects.write.parquet(quarantine_path)
    return spark.read.schema(rejects.schema).parquet(quarantine_path)


def frame_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages lost by publishing only the first of each frame, per kind and symbol."""
    return frames.audit_message_loss(load(spark, data_dir, "feed_frames"))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages whose kind and symbol match a watchlist subscription."""
    messages = frames.route(frames.explode_frames(load(spark, data_dir, "feed_frames")))
    subscribed = subscriptions.filter_subscribed(
        messages, load(spark, data_dir, "watchlists")
    )
    return subscribed.select("seq", "pos", "kind", "symbol", "timestamp")


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, flagging subscriptions with no messages and symbols received without a subscription."""
    tables = ("watchlists", "quote_ticks", "minute_bars")
    return subscriptions.coverage(*(load(spark, data_dir, name) for name in tables))


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw quote topic into typed rows; undecodable payloads yield null fields."""
    return payloads.decode_quotes(load(spark, data_dir, "quote_topic"))


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw bar topic into typed rows; undecodable payloads yield null fields."""
    return payloads.decode_bars(load(spark, data_dir, "bar_topic"))


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw payload, also storing the bytes of those that are not JSON objects.

    The output table is partitioned by status so invalid payloads can be read without a full scan.
    """
    classified = _analyse_topics(
        spark, data_dir, lambda records, _: payloads.classify_payloads(records)
    )
    invalid_payload = F.when(F.col("status") != OBJECT, F.col("value")).alias("value")
    summary_columns = ["kind", "seq", "status", "key_count", "payload_bytes"]
    report = classified.select(*summary_columns, invalid_payload)
    folder = new_run_folder(spark, "payload-triage")
    report.write.partitionBy("status").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder).select(*summary_columns)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped and well-typed values for each schema field in the raw topics."""
    return _analyse_topics(
        spark,
        data_dir,
        lambda records, kind: payloads.profile_fields(records, kind.fields),
    )


def _messages(
    spark: SparkSession, data_dir: str, kind: MessageKind, first_only: bool = False
) -> DataFrame:
    messages = frames.explode_frames(load(spark, data_dir, "feed_frames"), first_only)
    return frames.normalize_messages(messages, kind).select(
        "seq", "pos", *kind.normalized_fields
    )


def _analyse_topics(
    spark: SparkSession,
    data_dir: str,
    analyse: Callable[[DataFrame, MessageKind], DataFrame],
) -> DataFrame:
    return union_all(
        analyse(load(spark, data_dir, f"{kind.name}_topic"), kind).select(
            F.lit(kind.name).alias("kind"), "*"
        )
        for kind in KINDS
    )
