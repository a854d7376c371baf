"""Emit errors and warnings exactly once, in digests that are finalized when their window closes.

Each log has its own clock: the maximum log time seen in its records so far. A window closes when the
clock is ``delay_seconds`` past its end, and alerts for a closed window are late. A Spark watermark would
be shared by all logs and advance only between batches, so a high-volume log could make a low-volume log's
alerts late, and results would depend on batch boundaries. The state consists of each log's clock and
the partial digests of its open windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import SECOND, period_start, add_micros
from marketlens.functions.log_text import ERROR, RECORD_PREFIX, WARN
from marketlens.operators.columns import union_all
from marketlens.operators.joins import join_lookup
from marketlens.operators.log_records import concat_ordered, with_headers
from marketlens.operators.progress import RECORD_KEY
from marketlens.operators.running import (
    LINE_NUMBER_BLOCK_BITS,
    RunningAggregator,
    preceding_max,
)
from marketlens.session import cached
from marketlens.sources import files
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.sources.live import LiveTable, SnapshotTable
from marketlens.streaming.job import FOLLOW, Job, RunOptions
from marketlens.streaming.logs import RecordAssembler

ALERT_FIELDS = RECORD_KEY | {
    "kind": "string",
    "window_start": "timestamp",
    "records": "bigint",
    "text": "string",
}


class AlertDispatcher:
    """Write each alert exactly once to one of two append-only live tables.

    ``digests`` has one row per log, kind and closed window. ``late`` has one row per alert that arrived after
    its window closed or has no log time. Each table is registered in the session catalog if given a name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: float = 1,
        delay_seconds: float = 1,
        digests_name: str | None = None,
        late_name: str | None = None,
    ):
        self.window = round(window_seconds * SECOND)
        self.delay = round(delay_seconds * SECOND)
        if self.window <= 0 or self.delay < 0:
            raise ValueError(
                "A window has a positive length, and cannot close before its end."
            )
        self.spark = spark
        self._end_mark = f"{folder}/ended"
        self.digests = LiveTable(
            spark, f"{folder}/digests", ALERT_FIELDS, name=digests_name
        )
        self.late = LiveTable(spark, f"{folder}/late", ALERT_FIELDS, name=late_name)
        self._state = SnapshotTable(
            spark, f"{folder}/waiting", ALERT_FIELDS | {"clock": "timestamp"}
        )
        self._assembler = RecordAssembler(spark, folder, self._dispatch)

    def start(
        self,
        logs: GrowingLogs | DataFrame,
        options: RunOptions = FOLLOW,
        prefix: str = RECORD_PREFIX,
    ) -> Job:
        """Tail log files or consume a stream of ``(file, line_no, line)`` rows."""
        if files.exists(self.spark, self._end_mark):
            raise ValueError(
                "These logs were declared ended, and all their windows are closed."
            )
        if isinstance(logs, GrowingLogs):
            return self._assembler.follow(logs, options, prefix, show_newest=False)
        return self._assembler.start(logs, options, prefix)

    def finish(self) -> None:
        """Mark the logs as permanently ended, flush their last records and close all windows. Stop the job first."""
        files.create_text(self.spark, self._end_mark, "")
        self._assembler.flush()

    def waiting(self) -> DataFrame:
        """Return the partial digests of windows that are still open."""
        return (
            self._state.read().filter(F.col("kind").isNotNull()).select(*ALERT_FIELDS)
        )

    def _dispatch(self, records_df: DataFrame, batch_id: int, is_last: bool) -> None:
        state_df = self._state.before(batch_id)
        is_alert = F.col("kind").isin(ERROR, WARN)
        parsed_df = with_headers(records_df).select(
            *RECORD_KEY,
            "kind",
            "log_time",
            period_start("log_time", self.window).alias("window_start"),
            F.lit(1).cast("bigint").alias("records"),
            F.when(is_alert, F.col("record")).alias("text"),
        )
        clock_aggregator = RunningAggregator(
            ["file"],
            "first_line",
            {"clock": preceding_max(F.col("log_time"))},
            LINE_NUMBER_BLOCK_BITS,
        )
        with cached(parsed_df), clock_aggregator.advance(
            parsed_df, state_df.select("file", "clock").dropna()
        ) as (with_clock_df, clocks_df):
            alerts_df = with_clock_df.filter(is_alert)
            is_late = F.col("log_time").isNull() | self._is_closed()
            windows_df = _aggregate_digests(
                union_all([state_df.filter(is_alert), alerts_df.filter(~is_late)])
            )
            sink = F.when(self._is_closed() | is_last, "digest").otherwise("waiting")
            digests_df = join_lookup(
                windows_df, clocks_df, ["file"], spread_by=["first_line"]
            ).withColumn("sink", sink)
            late_df = alerts_df.filter(is_late).withColumn("sink", F.lit("late"))
            with cached(
                union_all([digests_df, late_df]).select("sink", *ALERT_FIELDS)
            ) as routed_df:
                self.digests.append(
                    routed_df.filter(F.col("sink") == "digest"), batch_id
                )
                self.late.append(routed_df.filter(F.col("sink") == "late"), batch_id)
                self._state.replace(
                    union_all(
                        [routed_df.filter(F.col("sink") == "waiting"), clocks_df]
                    ),
                    batch_id,
                )

    def _is_closed(self) -> Column:
        return F.coalesce(
            add_micros("window_start", self.window + self.delay) <= F.col("clock"),
            F.lit(False),
        )


def _aggregate_digests(alerts_df: DataFrame) -> DataFrame:
    """Merge new alerts and partial digests into one row per log, kind and window."""
    return alerts_df.groupBy("file", "kind", "window_start").agg(
        F.min("first_line").alias("first_line"),
        F.sum("records").alias("records"),
        concat_ordered("first_line", "text").alias("text"),
    )
