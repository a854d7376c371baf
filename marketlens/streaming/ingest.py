"""Ingestion layer: publish captured feed frames to the raw topics."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import frames
from marketlens.operators.subscriptions import filter_subscribed
from marketlens.schemas import BARS, KINDS, QUOTES, SEQ
from marketlens.session import cached
from marketlens.sources.captures import FrameSource
from marketlens.sources.live import LiveTable, SnapshotTable
from marketlens.sources.topics import Topic, publish_routed
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_writers
from marketlens.streaming.ordered import Step, Steps, job_id
from marketlens.streaming.subscriptions import LiveSubscriptions


def start_ingest(
    spark: SparkSession,
    source: FrameSource,
    quote_topic: Topic | None,
    bar_topic: Topic | None,
    checkpoint: str,
    options: RunOptions = FOLLOW,
    watchlists: DataFrame | LiveSubscriptions | None = None,
    quarantine: str | None = None,
    every_message: bool = False,
) -> Job:
    """Publish the first message of each frame, with expanded field names, to the topic for its kind.

    Malformed frames, and frames whose first message has a missing key or an unsupported type, are written
    to the ``quarantine`` table if one is set. With ``watchlists``, static or live, only subscribed symbols
    are published. With ``every_message``, all messages in a frame are published, and sequence numbers are
    reassigned from 0. Kinds without a topic are skipped. Frames are parsed once for both topics.
    """
    if every_message and isinstance(watchlists, LiveSubscriptions):
        raise ValueError(
            "Watchlists change at the seq of a frame, which numbering every message does not keep."
        )
    topics = {
        kind.name: topic
        for kind, topic in ((QUOTES, quote_topic), (BARS, bar_topic))
        if topic is not None
    }
    ingest_job_id = job_id(spark, checkpoint)
    count_table = SnapshotTable(
        spark, f"{checkpoint}/numbered", frames.MESSAGE_COUNT_SCHEMA
    )
    rejected_table = quarantine and quarantine_table(spark, quarantine)

    def publish(frames_df: DataFrame, step: Step) -> None:
        with ExitStack() as stack:
            messages_df = frames.explode_frames(frames_df, first_only=not every_message)
            if every_message:
                messages_df = stack.enter_context(cached(messages_df))
                messages_df, count_df = frames.assign_sequence_numbers(
                    messages_df, count_table.before(step.number)
                )
                count_table.replace(count_df, step.number)
            messages_df = frames.build_raw_topic_messages(
                messages_df, *(kind for kind in KINDS if kind.name in topics)
            )
            if isinstance(watchlists, LiveSubscriptions):
                messages_df = stack.enter_context(
                    watchlists.admitting(messages_df, step)
                )
            elif watchlists is not None:
                messages_df = filter_subscribed(messages_df, watchlists)
            publish_routed(
                messages_df, "kind", topics, f"{ingest_job_id}-{step.number}"
            )
        if rejected_table:
            rejected_table.append(frames.find_rejected_frames(frames_df), step.number)

    writer = Steps(spark, f"{checkpoint}/steps", publish, options).of_source(
        source, checkpoint
    )
    return start_writers({"batches": writer}, checkpoint, options)


def quarantine_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of rejected frames and their rejection reasons."""
    return LiveTable(
        spark,
        path,
        SEQ | {"reason": "string", "missing_keys": "string", "value": "string"},
    )
