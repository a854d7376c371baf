"""Serving layer: the tables behind the quote and bar dashboards.

Both number and count messages in arrival order, one step at a time (see ``ordered``).
State is passed between steps as a snapshot of the running aggregates. Storing it in a table rather than
in keyed operator state lets a single symbol's rows, or a global count, be parallelized across all tasks.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import market
from marketlens.functions.documents import MALFORMED, NOT_OBJECT, OBJECT
from marketlens.operators import bars, payloads, quotes
from marketlens.operators.columns import summed_count
from marketlens.operators.running import (
    RunningAggregator,
    running_count,
    running_max,
    running_min,
    previous,
    with_position,
)
from marketlens.schemas import BAR, QUOTE, QUOTE_MEASURES, SEQ, Fields
from marketlens.session import side_by_side
from marketlens.sources.live import BATCH, LiveTable, SnapshotTable
from marketlens.sources.topics import Topic
from marketlens.streaming.job import FOLLOW, Job, RunOptions, start_job_group
from marketlens.streaming.ordered import follow_in_order

_STATUS_FIELDS = SEQ | {"status": "string"}
_COUNTER_FIELDS = {"total_quotes": "bigint", "missing_quotes": "bigint"}
_QUOTE_MESSAGE_FIELDS = (
    _STATUS_FIELDS
    | {name: QUOTE[name] for name in ("symbol", "timestamp", "bid_price", "ask_price")}
    | QUOTE_MEASURES
    | {"position": "bigint"}
    | _COUNTER_FIELDS
    | {"dqi": "double", "value": "binary"}
)
_BAR_MESSAGE_FIELDS = (
    _STATUS_FIELDS
    | BAR
    | {"new_symbol": "boolean", "position": "bigint", "max_volume": "double"}
    | {"volume_axis_max": "double", "value": "binary"}
)
_SYMBOL_FIELDS = {
    "symbol": "string",
    "first_seq": "bigint",
    "valid_bars": "bigint",
    "rejected_bars": "bigint",
    "max_volume": "double",
    "last_close": "double",
}


class _Board(ABC):
    """Write each message once to a table partitioned by ``status``; each view reads only its partitions.

    If ``name`` is set, the table is registered in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        messages: Fields,
        state_fields: Fields,
        name: str | None,
    ):
        self.spark, self.folder = spark, folder
        self._messages = LiveTable(
            spark, f"{folder}/messages", messages, "status", name
        )
        self._state = SnapshotTable(spark, f"{folder}/state", state_fields)

    def messages(self) -> DataFrame:
        """Return one row per message, regardless of status."""
        return self._messages.read()

    def messages_by_step(self) -> DataFrame:
        """Return ``messages`` with the number of the ``step`` that processed each one."""
        return self._messages.read_with_batch().withColumnRenamed(BATCH, "step")

    def errors(self) -> DataFrame:
        """Return the payloads that are not JSON objects, with their original bytes."""
        return self._with_status(MALFORMED, NOT_OBJECT).select("seq", "status", "value")

    def _with_status(self, *statuses: str) -> DataFrame:
        return self.messages().filter(F.col("status").isin(*statuses))

    def _start(
        self,
        topic: Topic,
        fields: Fields,
        validation_status: Column,
        options: RunOptions,
    ) -> Job:
        def decode_and_validate(records_df: DataFrame) -> DataFrame:
            is_object = F.col("payload_status") == OBJECT
            return payloads.decode(records_df, fields).select(
                "seq",
                *fields,
                F.when(is_object, validation_status)
                .otherwise(F.col("payload_status"))
                .alias("status"),
                F.when(~is_object, F.col("value")).alias("value"),
            )

        return follow_in_order(
            self.spark,
            topic,
            decode_and_validate,
            self._process,
            f"{self.folder}/checkpoint",
            options,
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._figures().advance(batch_df, self._state.before(batch_id)) as (
            running_df,
            next_state_df,
        ):
            side_by_side(
                self.spark,
                lambda: self._messages.append(self._finish(running_df), batch_id),
                lambda: self._state.replace(next_state_df, batch_id),
            )

    @abstractmethod
    def _figures(self) -> RunningAggregator:
        """Return the aggregator that computes running aggregates over the messages."""

    @abstractmethod
    def _finish(self, df: DataFrame) -> DataFrame:
        """Derive the output columns from messages and their running aggregates."""


class QuoteBoard(_Board):
    """The spread, bid-ask and imbalance series and the DQI, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        super().__init__(spark, folder, _QUOTE_MESSAGE_FIELDS, _COUNTER_FIELDS, name)

    def start(self, topic: Topic, options: RunOptions = FOLLOW) -> Job:
        """Replay a raw or processed quote topic, then consume new messages."""
        validation_status = F.when(market.is_complete_quote(), "complete").otherwise(
            "incomplete"
        )
        return self._start(topic, QUOTE, validation_status, options)

    def series(self, chart: str) -> DataFrame:
        """Return the data points for the ``spread``, ``bid_ask`` or ``imbalance`` chart."""
        return quotes.chart_series(self._with_status("complete"), chart)

    def warnings(self) -> DataFrame:
        """Return the incomplete quotes."""
        return self._with_status("incomplete").drop("status", "position", "value")

    def current_dqi(self) -> DataFrame:
        """Return one row with both counters and the DQI as of the latest step. DQI is null until a quote arrives."""
        return (
            self._state.read()
            .agg(*map(summed_count, _COUNTER_FIELDS))
            .withColumn("dqi", market.dqi())
        )

    def _figures(self) -> RunningAggregator:
        status = F.col("status")
        counters = {
            "total_quotes": running_count(status.isin("complete", "incomplete")),
            "missing_quotes": running_count(status == "incomplete"),
        }
        return RunningAggregator([], "seq", counters)

    def _finish(self, df: DataFrame) -> DataFrame:
        status = F.col("status")
        is_counted = status.isin("complete", "incomplete")
        position = F.col("total_quotes") - F.col("missing_quotes") - 1
        return (
            quotes.enrich(df)
            .withColumns(
                {name: F.when(is_counted, F.col(name)) for name in _COUNTER_FIELDS}
            )
            .withColumns(
                {
                    "position": F.when(status == "complete", position),
                    "dqi": market.dqi(),
                }
            )
        )


class BarBoard(_Board):
    """The symbol registry and each symbol's candlestick and volume history, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        super().__init__(spark, folder, _BAR_MESSAGE_FIELDS, _SYMBOL_FIELDS, name)

    def start(self, topic: Topic, options: RunOptions = FOLLOW) -> Job:
        """Replay a raw or processed bar topic, then consume new messages."""
        validation_status = (
            F.when(F.col("symbol").isNull(), "ignored")
            .when(market.is_valid_bar(), "valid")
            .otherwise("rejected")
        )
        return self._start(topic, BAR, validation_status, options)

    def symbols(self) -> DataFrame:
        """Return each symbol's first sequence number, bar counts, maximum valid volume and last valid close."""
        return quotes.named(self._state.read())

    def registry(self) -> DataFrame:
        """Return ``symbols`` with their ``position`` in first-seen order."""
        return with_position(self.symbols(), order="first_seq")

    def history(self) -> DataFrame:
        """Return the valid bars, numbered per symbol, with the running maximum volume."""
        return self._with_status("valid").drop("status", "new_symbol", "value")

    def series(self, chart: str) -> DataFrame:
        """Return the data points for the ``candlestick`` or ``close_volume`` chart."""
        return bars.select_chart_series(self.history(), chart)

    def rejected(self) -> DataFrame:
        """Return the rejected bars with their symbol, values and the fields that failed validation."""
        return bars.rejected_bars(self._with_status("rejected").select("seq", *BAR))

    def _figures(self) -> RunningAggregator:
        status = F.col("status")
        aggregates = {
            "first_seq": running_min(F.col("seq")),
            "valid_bars": running_count(status == "valid"),
            "rejected_bars": running_count(status == "rejected"),
            "max_volume": running_max(bars.when_valid_bar(F.col("volume"))),
            "last_close": previous(bars.when_valid_bar(F.col("close_price"))),
        }
        return RunningAggregator(["symbol"], "seq", aggregates)

    def _finish(self, df: DataFrame) -> DataFrame:
        is_valid = F.col("status") == "valid"
        is_first = F.col("valid_bars") + F.col("rejected_bars") == 1
        output_columns = {
            "new_symbol": F.col("symbol").isNotNull() & is_first,
            "position": F.when(is_valid, F.col("valid_bars") - 1),
            "max_volume": F.when(is_valid, F.col("max_volume")),
        }
        return df.withColumns(output_columns).withColumn(
            "volume_axis_max", market.volume_axis_max()
        )


class Dashboards:
    """The quote and bar dashboards, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.quotes = QuoteBoard(spark, f"{folder}/quotes")
        self.bars = BarBoard(spark, f"{folder}/bars")

    def start(
        self, quote_topic: Topic, bar_topic: Topic, options: RunOptions = FOLLOW
    ) -> Job:
        """Process both topics' backlogs in steps of ``options.step_messages``, then consume new messages."""
        return start_job_group(
            lambda: self.quotes.start(quote_topic, options),
            lambda: self.bars.start(bar_topic, options),
        )
