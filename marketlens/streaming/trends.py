"""Running VWAP and percentage change on the bar stream.

Bars are processed in arrival order, one step at a time (see ``ordered``). Each symbol's running sums and
last close are persisted between steps in a keyed state table, and a step upserts only the symbols it has
bars for. Unlike keyed operator state, this keeps a hot symbol's bars distributed across all tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import payloads
from marketlens.operators.bars import trend_aggregates, valid_bars, with_trend_ratios
from marketlens.schemas import BAR, BAR_TRENDS, SEQ
from marketlens.session import cached
from marketlens.sources.archive import SymbolArchive
from marketlens.sources.live import LiveTable, UpsertTable, latest_by
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions
from marketlens.streaming.ordered import follow_in_order, job_id

_STATE_FIELDS = {
    "symbol": "string",
    "price_volume_sum": "double",
    "total_volume": "double",
    "prev_close_price": "double",
}
_CHANGE_FIELDS = (
    SEQ
    | {name: BAR[name] for name in ("symbol", "timestamp", "close_price")}
    | {name: BAR_TRENDS[name] for name in ("prev_close_price", "percentage_change")}
)


def start_bar_analytics(
    spark: SparkSession,
    source: Topic,
    archive: SymbolArchive,
    processed: Topic,
    checkpoint: str,
    options: RunOptions = FOLLOW,
) -> Job:
    """Enrich valid bars with VWAP and percentage change, archive them exactly once and republish them.

    A retried step may publish duplicates to a Kafka topic, with the same ``seq``.
    """
    archive.require_checkpoint(spark, checkpoint)
    current_job_id = job_id(spark, checkpoint)

    def write_batch(enriched_df: DataFrame, batch_id: int) -> None:
        with cached(enriched_df):
            archive.append_batch(enriched_df, batch_id)
            processed.publish(
                payloads.encode(enriched_df, archive.fields),
                f"{current_job_id}-{batch_id}",
            )

    return _start_trends(spark, source, write_batch, checkpoint, options)


class PriceChanges:
    """A live table of each valid bar's change from its symbol's previous close."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark, self.folder = spark, folder
        self.table = LiveTable(spark, f"{folder}/changes", _CHANGE_FIELDS, name=name)

    def start(self, source: Topic, options: RunOptions = FOLLOW) -> Job:
        """Start consuming a bar topic."""
        checkpoint = f"{self.folder}/checkpoint"
        return _start_trends(self.spark, source, self.table.append, checkpoint, options)


def _start_trends(
    spark: SparkSession,
    source: Topic,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
) -> Job:
    state = UpsertTable(
        spark, f"{checkpoint}/trends", _STATE_FIELDS, latest_by("symbol")
    )

    def decode_valid_bars(records: DataFrame) -> DataFrame:
        return valid_bars(payloads.decode_bars(records))

    def process_step(bars: DataFrame, step: int) -> None:
        previous_state = state.read(before=step).join(
            bars.select("symbol").distinct(), "symbol", "left_semi"
        )
        with trend_aggregates().advance(bars, previous_state) as (
            running_aggregates,
            updated_state,
        ):
            write_batch(with_trend_ratios(running_aggregates), step)
            state.upsert(updated_state, step)

    return follow_in_order(
        spark, source, decode_valid_bars, process_step, checkpoint, options
    )
