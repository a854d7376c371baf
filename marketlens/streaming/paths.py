"""End-to-end pipelines from feed frames to dashboard tables, started with one call."""

from dataclasses import replace

from pyspark.sql import SparkSession

from marketlens.schemas import QUOTES, MessageKind
from marketlens.sources.archive import bar_archive, quote_archive
from marketlens.sources.captures import FrameSource
from marketlens.sources.topics import EARLIEST, FolderTopic, Topic
from marketlens.streaming.boards import BarBoard, QuoteBoard
from marketlens.streaming.ingest import start_ingest
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_job_group
from marketlens.streaming.metrics import JobMetrics
from marketlens.streaming.relays import start_bar_relay, start_quote_relay


class MarketPath:
    """Pipeline for quotes or bars: frames -> raw topic -> archive and processed topic -> dashboard.

    All data is stored under ``folder``, including the topics unless they are passed in.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: MessageKind,
        folder: str,
        raw: Topic | None = None,
        processed: Topic | None = None,
    ):
        self.spark = spark
        self.kind = kind
        self.folder = folder
        self.raw = raw or FolderTopic(f"{folder}/raw", kind.raw_topic)
        self.processed = processed or FolderTopic(
            f"{folder}/processed", kind.processed_topic
        )
        if kind is QUOTES:
            self.archive = quote_archive(f"{folder}/archive")
            self.board = QuoteBoard(spark, f"{folder}/board")
        else:
            self.archive = bar_archive(f"{folder}/archive")
            self.board = BarBoard(spark, f"{folder}/board")

    def start(self, frames: FrameSource, options: RunOptions = FOLLOW) -> Job:
        """Start all stages. With ``options.once``, each runs to completion before the next starts."""
        downstream_options = replace(options, start=EARLIEST)

        def wait_if_once(job: Job) -> Job:
            if options.once:
                job.wait()
            return job

        return start_job_group(
            lambda: wait_if_once(self.start_ingest(frames, options)),
            lambda: wait_if_once(self.start_relay(downstream_options)),
            lambda: self.board.start(self.processed, downstream_options),
        )

    def start_ingest(self, frames: FrameSource, options: RunOptions = FOLLOW) -> Job:
        """Start only the stage from frames to the raw topic."""
        topics = (self.raw, None) if self.kind is QUOTES else (None, self.raw)
        return start_ingest(
            self.spark, frames, *topics, f"{self.folder}/checkpoint/ingest", options
        )

    def start_relay(
        self, options: RunOptions = FOLLOW, metrics: JobMetrics | None = None
    ) -> Job:
        """Start only the stage from the raw topic to the archive and the processed topic."""
        start_fn = start_quote_relay if self.kind is QUOTES else start_bar_relay
        checkpoint = f"{self.folder}/checkpoint/relay"
        return start_fn(
            self.spark,
            self.raw,
            self.archive,
            self.processed,
            checkpoint,
            options,
            metrics,
        )
