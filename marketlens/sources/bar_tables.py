"""Incrementally loaded bar tables: an append-only history and a table of one-minute candles."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.operators.bars import valid_bars
from marketlens.operators.candles import build_minute_candles
from marketlens.operators.running import RunningAggregator, running_count
from marketlens.schemas import BAR, OHLCV, SEQ
from marketlens.session import materialize, new_table_name
from marketlens.sources import catalog, files
from marketlens.sources.committed import (
    TransactionalTable,
    ConcurrentModificationError,
    TableVersion,
    partition_value,
)

HISTORY_FIELDS = {"origin": "string"} | SEQ | BAR | {"position": "bigint"}
CANDLE_FIELDS = (
    {"symbol": "string", "minute": "timestamp"}
    | SEQ
    | OHLCV
    | {"action": "string", "day": "date"}
)
_BAR_COUNT_FIELDS = {"symbol": "string", "bars": "bigint"}
_LOAD_PARTITION = "load"
# The leading underscore makes Spark skip this subfolder when reading a load partition.
_STATE_FOLDER = "_state"


@dataclass(frozen=True)
class BarHistory:
    """Append-only table of valid bars, numbered per symbol by load order, then arrival order.

    Each load is committed atomically as one partition, bucketed by symbol and sorted by position. It also
    stores the cumulative bar count per symbol, from which the next load continues numbering.
    ``buckets`` must not change once the table exists.
    """

    path: str
    buckets: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full history."""
        return files.read_table(spark, self.path, HISTORY_FIELDS)

    def declare(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Register the current history in the session catalog and return it as a DataFrame.

        The catalog's bucketing metadata lets Spark prune buckets when filtering by symbol, and group by
        symbol without a shuffle.
        """
        num_buckets = self._notes(spark, self._loads(spark))["buckets"]
        bucket_clause = f"CLUSTERED BY (symbol) SORTED BY (symbol, position) INTO {num_buckets} BUCKETS"
        catalog.register_table(
            spark,
            table_name,
            self.path,
            HISTORY_FIELDS | {_LOAD_PARTITION: "int"},
            [_LOAD_PARTITION],
            bucket_clause,
        )
        return spark.table(table_name).select(*HISTORY_FIELDS)

    def lengths(self, spark: SparkSession) -> DataFrame:
        """Return the ``bars`` count per symbol from stored state, without scanning the data."""
        return self._lengths(spark, self._loads(spark))

    def append(self, bars_df: DataFrame, origin: str) -> None:
        """Append a load identified by ``origin``, without deduplicating or reading or rewriting existing bars.

        Retries are idempotent, even after a crash. Reusing an ``origin`` with different bars raises ``ValueError``.
        """
        spark = bars_df.sparkSession
        valid_df = valid_bars(bars_df).select(*SEQ, *BAR)
        num_loads = self._loads(spark)
        metadata = self._notes(spark, num_loads)
        counts_df = self._lengths(spark, num_loads)
        fingerprint = list(
            valid_df.agg(F.count("*"), F.bit_xor(F.xxhash64(*valid_df.columns))).first()
        )
        if metadata["origins"].get(origin) == fingerprint:
            return
        if origin in metadata["origins"]:
            raise ValueError(
                f"The history at {self.path} already holds the load {origin!r}, with other bars."
            )
        if metadata["buckets"] != self.buckets:
            raise ValueError(
                f"The history at {self.path} has {metadata['buckets']} buckets, not {self.buckets}."
            )

        load_path = f"{self.path}/{_LOAD_PARTITION}={num_loads}"
        staging_path = files.make_staging_path(load_path)
        with RunningAggregator(["symbol"], "seq", {"bars": running_count()}).advance(
            valid_df, counts_df
        ) as (numbered_df, state_df):
            self._write_buckets(
                numbered_df.withColumns(
                    {"origin": F.lit(origin), "position": F.col("bars") - 1}
                ),
                staging_path,
            )
            state_df.select(*_BAR_COUNT_FIELDS).write.parquet(
                f"{staging_path}/{_STATE_FOLDER}/lengths"
            )
        metadata["origins"][origin] = fingerprint
        files.create_text(
            spark, f"{staging_path}/{_STATE_FOLDER}/notes.json", json.dumps(metadata)
        )
        if not files.commit_staged_path(spark, staging_path, load_path):
            raise ConcurrentModificationError(
                f"{self.path} got another load meanwhile."
            )

    def _write_buckets(self, df: DataFrame, folder: str) -> None:
        """Write bucketed files through a temporary external table, since ``bucketBy`` requires ``saveAsTable``."""
        spark = df.sparkSession
        table_name = new_table_name("history_load")
        # Rebalance by bucket to limit the file count; AQE splits buckets skewed by a high-volume symbol.
        rebalanced_df = df.withColumn(
            "bucket", F.pmod(F.hash("symbol"), F.lit(self.buckets))
        ).hint("rebalance", "bucket")
        writer = (
            rebalanced_df.select(*HISTORY_FIELDS)
            .write.bucketBy(self.buckets, "symbol")
            .sortBy("symbol", "position")
        )
        writer.saveAsTable(
            table_name, "parquet", path=files.get_qualified_path(spark, folder)
        )
        spark.sql(f"DROP TABLE {table_name}")

    def _loads(self, spark: SparkSession) -> int:
        return sum(
            name.startswith(f"{_LOAD_PARTITION}=")
            for name in files.list_folder(spark, self.path)
        )

    def _lengths(self, spark: SparkSession, num_loads: int) -> DataFrame:
        return files.read_folders(
            spark,
            [f"{self._state(num_loads)}/lengths"] if num_loads else [],
            _BAR_COUNT_FIELDS,
        )

    def _notes(self, spark: SparkSession, num_loads: int) -> dict:
        if not num_loads:
            return {"buckets": self.buckets, "origins": {}}
        return json.loads(
            files.read_text(spark, f"{self._state(num_loads)}/notes.json")
        )

    def _state(self, num_loads: int) -> str:
        return f"{self.path}/{_LOAD_PARTITION}={num_loads - 1}/{_STATE_FOLDER}"


@dataclass(frozen=True)
class CandleTable:
    """Table with one bar per symbol and minute, partitioned by UTC day. Merges are atomic.

    ``action`` records how a row was written: ``kept`` from the initial load, or ``inserted`` or
    ``replaced`` by a merge.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table."""
        return self._table(spark).read().drop("folder")

    def create(self, bars_df: DataFrame) -> None:
        """Write the initial load. Raises ``ValueError`` if the table already exists."""
        version = self._table(bars_df.sparkSession).version()
        if version.commits:
            raise ValueError(f"The table at {self.path} already exists.")
        self._replace(
            version,
            [],
            _build_candles_with_day(bars_df).withColumn("action", F.lit("kept")),
        )

    def merge(self, bars_df: DataFrame) -> None:
        """Idempotently upsert bars by symbol and minute.

        Only the affected day partitions are read and rewritten.
        """
        source_df = materialize(_build_candles_with_day(bars_df))
        days = [
            row[0]
            for row in source_df.select(F.col("day").cast("string"))
            .distinct()
            .collect()
        ]
        table = self._table(bars_df.sparkSession)
        version = table.version()
        target_df = table.read(version.folders_of(days))
        join_keys = ["symbol", "minute", "day"]
        bar_struct = F.struct("seq", *OHLCV)
        old = F.col("old")
        new = F.col("new")
        action = F.col("action")
        joined_df = target_df.select(
            *join_keys, bar_struct.alias("old"), "action"
        ).join(source_df.select(*join_keys, bar_struct.alias("new")), join_keys, "full")
        merge_action = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull() | ((new == old) & (action != "kept")), action)
            .otherwise("replaced")
        )
        merged_df = joined_df.select(
            *join_keys, F.coalesce(new, old).alias("bar"), merge_action.alias("action")
        )
        self._replace(version, days, merged_df.select(*join_keys, "bar.*", "action"))

    def _replace(
        self, base_version: TableVersion, days: list[str], candles_df: DataFrame
    ) -> None:
        table = self._table(candles_df.sparkSession)
        old_folders = base_version.folders_of(days)
        new_folders = table.write(candles_df.hint("rebalance", "day"))
        affected_days = [partition_value(folder) for folder in new_folders]
        table.commit(
            base_version,
            dict.fromkeys(new_folders, True),
            old_folders,
            still_holds=lambda latest: latest.folders_of(affected_days) == old_folders,
        )

    def _table(self, spark: SparkSession) -> TransactionalTable:
        return TransactionalTable(spark, self.path, CANDLE_FIELDS, "day")


def _build_candles_with_day(bars_df: DataFrame) -> DataFrame:
    return build_minute_candles(bars_df).withColumn("day", to_utc_date("minute"))
