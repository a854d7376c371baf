"""Parquet archives of quotes or bars, partitioned by arrival date and symbol. Rows without a symbol are dropped.

    <path>/write_id=<id>/period=<day>/symbol_key=<symbol>/*.parquet
    <path>/index/

Streaming ingestion, compaction and backfill share one archive. Each writes new files first and then
commits a change to the index (see ``archive_index`` and ``committed``), so a crash cannot lose or
duplicate rows. Each uses the index entries to read only the partitions it needs.
"""

import time
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.operators.joins import join_lookup
from marketlens.operators.quotes import named
from marketlens.schemas import BAR, BAR_TRENDS, ENRICHED_QUOTE, RECEIVED_AT, SEQ, Fields
from marketlens.session import cached, materialize, side_by_side, with_defaults
from marketlens.sources import archive_index, committed, files
from marketlens.sources.archive_index import (
    SYMBOL_DAY_KEY,
    INDEX_ENTRY_FIELDS,
    FOLDER,
    KEY,
    MIXED_KEY,
    PERIOD,
    WRITE,
    symbol_key,
)
from marketlens.sources.committed import (
    TransactionalTable,
    ConcurrentModificationError,
    TableVersion,
)

ROWS_PER_FILE = 5_000_000
# Above this many symbols, it is cheaper to bucket small backlog batches first and partition them by symbol once.
MANY_SYMBOLS, BACKLOG_BUCKETS = 256, 32
# Compaction tier of those bucketed batches in the index. Merging promotes them to tier 0, that of a single batch.
_UNPARTITIONED = -1
# Commit metadata keys: the last archived batch ID, the last backfill's commit, and the highest backfilled seq.
_LAST_BATCH = "last_batch"
_LAST_BACKFILL = "last_backfill"
_BACKFILLED = "backfilled_through"


class SymbolArchive:
    """An archive with columns ``seq``, ``fields`` and ``received_at``. Supports at most one streaming writer.

    fan_in          number of a day's batches in one tier that triggers a merge into the next tier
    symbol_buckets  hash buckets per batch, for thousands of symbols; merging repartitions them by symbol
    least_day_rows  row threshold for a small day, in total or per ten symbols; multiple small days in one write
                    share a single partition per symbol
    grace_seconds   how long the streaming job retains its superseded batches for readers before deleting them
    """

    def __init__(
        self,
        path: str,
        fields: Fields,
        fan_in: int = 16,
        symbol_buckets: int | None = None,
        least_day_rows: int = 100_000,
        grace_seconds: float = 3_600,
    ):
        if fan_in < 2:
            raise ValueError("A merge takes at least two folders.")
        self.path = path
        self.fields = fields
        self.columns = SEQ | fields | RECEIVED_AT
        self.fan_in = fan_in
        self.symbol_buckets = symbol_buckets
        self.least_day_rows = least_day_rows
        self._own = files.FolderCleaner(grace_seconds)

    def read(
        self,
        spark: SparkSession,
        days: Collection[date] | None = None,
        seq_range: tuple[int, int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read archived rows, optionally filtered by UTC arrival ``days`` and an inclusive ``seq`` range."""
        entries_df = self.entries(spark, days, version)
        predicate = F.lit(True)
        if days is not None:
            predicate &= to_utc_date("received_at").isin(list(days))
        if seq_range is not None:
            entries_df = entries_df.filter(
                (F.col("last_seq") >= seq_range[0])
                & (F.col("first_seq") <= seq_range[1])
            )
            predicate &= F.col("seq").between(*seq_range)
        return self._scan(entries_df).filter(predicate)

    def read_symbol(self, spark: SparkSession, symbol: str) -> DataFrame:
        """Read the rows for one symbol. Partitions without it are pruned before file listing."""
        predicate = F.col("symbol") == symbol
        return self._scan(self.entries(spark).filter(predicate)).filter(predicate)

    def entries(
        self,
        spark: SparkSession,
        days: Collection[date] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Return the index entries, one per data partition, symbol and day."""
        index = self.index(spark)
        entries_df = index.read(
            archive_index.get_index_partitions(version or index.version(), days)
        ).select(*INDEX_ENTRY_FIELDS)
        return (
            entries_df
            if days is None
            else entries_df.filter(F.col("day").isin(list(days)))
        )

    def inventory(self, spark: SparkSession, *aggregates: Column) -> DataFrame:
        """Return the number of ``rows`` and data ``files`` per symbol, plus any extra aggregates."""
        return (
            self.read(spark)
            .withColumn("file", F.input_file_name())
            .groupBy("symbol")
            .agg(
                F.count("*").alias("rows"),
                F.count_distinct("file").alias("files"),
                *aggregates,
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append a DataFrame to the archive."""
        index = self.index(df.sparkSession)
        added = self._store(index, df)
        index.commit(index.version(), added)

    def append_batch(
        self, df: DataFrame, batch_id: int, more_waiting: bool = False
    ) -> None:
        """Idempotently append a micro-batch, skipping backfilled rows, then run any pending compaction.

        ``more_waiting`` means another batch follows immediately. A batch with few rows and many symbols is then
        written to buckets, which stay readable, and the backlog's last batch repartitions them all by symbol.
        """
        index = self.index(df.sparkSession)
        snapshot = index.version()
        if batch_id > snapshot.notes.get(_LAST_BATCH, -1):
            of_backlog = more_waiting or bool(_get_unpartitioned_folders(snapshot))
            added = self._store(
                index,
                self._unless_backfilled(df, snapshot),
                self.symbol_buckets,
                of_backlog=of_backlog,
            )
            try:
                index.commit(
                    snapshot,
                    added,
                    (),
                    {_LAST_BATCH: batch_id},
                    lambda latest: latest.notes == snapshot.notes,
                )
            except ConcurrentModificationError:
                # A concurrent backfill may have added some of these rows, so retry.
                return self.append_batch(df, batch_id, more_waiting)
            self._note_as_own(index, added)
        self._merge_tiers(index, more_waiting)

    def require_checkpoint(self, spark: SparkSession, checkpoint: str) -> None:
        """Raise if the checkpoint is new but the archive already contains streamed batches.

        Batch IDs would restart, so new batches would be mistaken for ones already archived.
        """
        if (
            not files.exists(spark, checkpoint)
            and _LAST_BATCH in self.index(spark).version().notes
        ):
            raise ValueError(
                f"{self.path} holds rows that {checkpoint} knows nothing of."
            )

    def compact(
        self,
        spark: SparkSession,
        rows_per_file: int = ROWS_PER_FILE,
        days: Collection[date] | None = None,
    ) -> None:
        """Compact small files per symbol and day to about ``rows_per_file`` rows, optionally only for ``days``.

        Skips compacted files that are at least half full and symbols with a single small partition, so the
        cost scales with the data appended since the last run. A symbol's partition count never increases,
        and high-volume symbols are spread across tasks. The streaming job may run concurrently; if it
        merges the same batches first, this raises ``ConcurrentModificationError`` and changes nothing.
        """
        index = self.index(spark)
        snapshot = index.version()
        self._merge(
            index,
            snapshot,
            archive_index.get_index_partitions(snapshot, days),
            rows_per_file,
            everything=False,
        )

    def gaps(self, replay_df: DataFrame) -> DataFrame:
        """Count replayed rows missing from the archive by symbol and arrival date, as ``(symbol, day, missing)``."""
        return _count_rows_per_symbol_day(
            self._lacking(replay_df, self.index(replay_df.sparkSession).version())
        )

    def fill_gaps(self, replay_df: DataFrame) -> DataFrame:
        """Insert replayed rows whose ``seq`` is missing from the archive, and return the ``gaps`` found.

        Existing rows are never modified, so the replay may cover any range.
        """
        index = self.index(replay_df.sparkSession)
        snapshot = index.version()
        with cached(replay_df):
            missing_df = materialize(self._lacking(replay_df, snapshot))
        if seq_ranges := _get_daily_seq_ranges(missing_df):
            self._commit_backfill(
                index, snapshot, seq_ranges, self._store(index, missing_df), []
            )
        return _count_rows_per_symbol_day(missing_df)

    def replace_days(self, replay_df: DataFrame) -> None:
        """Overwrite each (symbol, day) present in the replay, and keep all other rows.

        A partition is read only if it contains both replaced and retained rows. If the streaming job appends to
        one of these days concurrently, this raises ``ConcurrentModificationError`` and changes nothing.
        """
        index = self.index(replay_df.sparkSession)
        snapshot = index.version()
        with cached(_with_day(named(replay_df).select(*self.columns))) as incoming_df:
            if not (seq_ranges := _get_daily_seq_ranges(incoming_df)):
                return
            output_df, unchanged_entries_df = incoming_df, None
            if old_folders := archive_index.get_index_partitions(snapshot, seq_ranges):
                keys_df = incoming_df.select(*SYMBOL_DAY_KEY).distinct()
                flagged_df = index.read(old_folders).join(
                    keys_df.withColumn("goes", F.lit(True)), SYMBOL_DAY_KEY, "left"
                )
                entries_df = materialize(
                    flagged_df.withColumn(
                        "is_hit", F.count("goes").over(Window.partitionBy(FOLDER)) > 0
                    )
                )
                colocated_df = _with_day(
                    self._scan(entries_df.filter(F.col("is_hit") & F.isnull("goes")))
                )
                output_df = incoming_df.unionByName(
                    join_lookup(colocated_df, keys_df, SYMBOL_DAY_KEY, "left_anti")
                )
                unchanged_entries_df = entries_df.filter(~F.col("is_hit"))
            self._commit_backfill(
                index,
                snapshot,
                seq_ranges,
                self._store(index, output_df, kept=unchanged_entries_df),
                old_folders,
            )

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """Return superseded or uncommitted paths. Delete them only while no writer is active."""
        live_paths = {
            f"{self.path}/{path}"
            for path in archive_index.get_covering_paths(self.entries(spark))
        }
        parents = {
            path.rsplit("/", depth)[0] for path in live_paths for depth in (1, 2)
        }

        def find_unused(folder: str) -> list[str]:
            paths = {
                f"{folder}/{name}"
                for name in files.list_folder(spark, folder)
                if "=" in name
            } - live_paths
            return [
                unused
                for path in sorted(paths)
                for unused in (find_unused(path) if path in parents else [path])
            ]

        return find_unused(self.path) + self.index(spark).unused_folders()

    def index(self, spark: SparkSession) -> TransactionalTable:
        """Return the index table backing ``entries``. Its commits also serve as the archive's commits."""
        return TransactionalTable(
            spark, f"{self.path}/index", INDEX_ENTRY_FIELDS, PERIOD
        )

    def _scan(self, entries_df: DataFrame) -> DataFrame:
        paths = [
            f"{self.path}/{path}"
            for path in archive_index.get_covering_paths(entries_df)
        ]
        return files.read_folders(
            entries_df.sparkSession,
            paths,
            self.columns,
            **files.NESTED,
            **files.VERIFIED,
        )

    def _lacking(self, replay_df: DataFrame, version: TableVersion) -> DataFrame:
        incoming_df = _with_day(named(replay_df).select(*self.columns))
        if not (seq_ranges := _get_daily_seq_ranges(incoming_df)):
            return incoming_df
        first_seqs, last_seqs = zip(*seq_ranges.values())
        archived_df = self.read(
            replay_df.sparkSession,
            seq_ranges,
            (min(first_seqs), max(last_seqs)),
            version,
        )
        return incoming_df.join(archived_df.select("seq"), "seq", "left_anti")

    def _unless_backfilled(self, df: DataFrame, snapshot: TableVersion) -> DataFrame:
        high_water_mark = snapshot.notes.get(_BACKFILLED)
        may_overlap = (
            high_water_mark is not None
            and not df.filter(F.col("seq") <= high_water_mark).isEmpty()
        )
        return self._lacking(df, snapshot) if may_overlap else df

    def _store(
        self,
        index: TransactionalTable,
        df: DataFrame,
        num_buckets: int | None = None,
        kept: DataFrame | None = None,
        of_backlog: bool = False,
    ) -> dict[str, int]:
        """Write rows, their index entries and any ``kept`` entries. Return ``{index folder: tier}`` to commit."""
        with cached(_with_day(named(df).select(*self.columns))) as dated_df:
            symbol_count = F.count_distinct("symbol")
            is_small = archive_index.is_small_day(
                F.count("*"), symbol_count, self.least_day_rows
            )
            # Safe to collect: there is only one row per day.
            if not (
                day_stats := dated_df.groupBy("day")
                .agg(is_small.alias("is_small"), symbol_count.alias("symbols"))
                .collect()
            ):
                return {}
            small_days, tier = [row.day for row in day_stats if row.is_small], 0
            if (
                of_backlog
                and not num_buckets
                and any(
                    row.is_small and row.symbols > MANY_SYMBOLS for row in day_stats
                )
            ):
                num_buckets, tier = BACKLOG_BUCKETS, _UNPARTITIONED
            partition_key = (
                archive_index.bucket_key(F.col("symbol"), num_buckets)
                if num_buckets
                else symbol_key(F.col("symbol"))
            )
            keyed_df = dated_df.withColumn(KEY, partition_key)
            is_mixed = F.col("day").isin(small_days if len(small_days) > 1 else [])
            period = F.when(is_mixed, MIXED_KEY).otherwise(F.col("day").cast("string"))
            # Rebalance by output partition to avoid small files; AQE splits skewed partitions.
            rebalanced_df = keyed_df.withColumn(PERIOD, period).hint(
                "rebalance", PERIOD, KEY
            )
            entries_df = archive_index.build_index_entries(
                keyed_df, self.columns
            ).withColumn(PERIOD, period)
            return dict.fromkeys(
                self._write(index, rebalanced_df, entries_df, kept), tier
            )

    def _write(
        self,
        index: TransactionalTable,
        df: DataFrame,
        entries_df: DataFrame,
        kept: DataFrame | None,
    ) -> list[str]:
        write_id = committed.new_write_id()

        def write_rows() -> None:
            sorted_df = df.select(*self.columns, PERIOD, KEY).sortWithinPartitions(
                PERIOD, KEY, "symbol", "seq"
            )
            writer = sorted_df.write.options(
                **files.inline_checksum_options(index.spark)
            )
            writer.partitionBy(PERIOD, KEY).parquet(self._data_path(write_id))

        def write_entries() -> list[str]:
            index_df = archive_index.with_write_id(entries_df, write_id)
            if kept is not None:
                index_df = index_df.unionByName(kept.select(*INDEX_ENTRY_FIELDS)).hint(
                    "rebalance", PERIOD
                )
            return index.write(index_df, write_id)

        with with_defaults(df.sparkSession, committed.WRITE_SETTINGS):
            return side_by_side(index.spark, write_rows, write_entries)[1]

    def _merge(
        self,
        index: TransactionalTable,
        snapshot: TableVersion,
        old_folders: list[str],
        rows_per_file: int,
        everything: bool,
    ) -> list[str]:
        """Compact the data referenced by the given index folders, and return the replacement index folders."""
        with cached(
            archive_index.plan_compaction(
                index.read(old_folders), rows_per_file, self.least_day_rows, everything
            )
        ) as plan_df:
            rewrite_df = plan_df.filter(F.isnotnull("files"))
            unchanged_df = plan_df.filter(F.isnull("files"))
            if total_rows := rewrite_df.agg(F.sum("rows")).first()[0]:
                # Use twice as many tasks as full files, so two of them rarely hash to the same task.
                num_tasks = max(
                    index.spark.sparkContext.defaultParallelism,
                    2 * total_rows // rows_per_file,
                )
                added = self._write(
                    index,
                    self._dealt(rewrite_df, num_tasks),
                    archive_index.merge_index_entries(rewrite_df),
                    unchanged_df,
                )
            elif everything:
                added = index.write(unchanged_df.hint("rebalance", PERIOD))
            else:
                return []
        index.commit(
            snapshot,
            dict.fromkeys(
                added, max(snapshot.folders[folder] for folder in old_folders) + 1
            ),
            old_folders,
        )
        return added

    def _dealt(self, plan_df: DataFrame, num_tasks: int) -> DataFrame:
        """Read the rows to compact and repartition them, salted by the planned file count per symbol and period."""
        period = F.regexp_extract(
            "_metadata.file_path", f"/{PERIOD}=([^/]+)/[^/]+/[^/]+$", 1
        )
        source_df = _with_day(self._scan(plan_df).withColumn(PERIOD, period))
        join_keys = [PERIOD, *SYMBOL_DAY_KEY]
        joined_df = join_lookup(
            source_df,
            plan_df.select(*join_keys, "target", "files").distinct(),
            join_keys,
        )
        keyed_df = joined_df.withColumns(
            {PERIOD: F.col("target"), KEY: symbol_key(F.col("symbol"))}
        )
        return keyed_df.repartition(
            num_tasks, PERIOD, KEY, F.pmod(F.xxhash64("seq"), "files")
        )

    def _merge_tiers(self, index: TransactionalTable, more_waiting: bool) -> None:
        def get_folders_to_merge(version: TableVersion) -> list[str]:
            return (
                [] if more_waiting else _get_unpartitioned_folders(version)
            ) or version.crowded_tier(self.fan_in)[1]

        while old_folders := get_folders_to_merge(snapshot := index.version()):
            try:
                self._note_as_own(
                    index,
                    self._merge(
                        index, snapshot, old_folders, ROWS_PER_FILE, everything=True
                    ),
                )
            except ConcurrentModificationError:
                # A concurrent compaction or backfill has already replaced these batches.
                continue
            latest = index.version()
            live_writes = (
                self.entries(index.spark, version=latest)
                .select(WRITE)
                .distinct()
                .collect()
            )
            live_paths = [
                *(self._data_path(row[WRITE]) for row in live_writes),
                *map(index.write_path, latest.folders),
            ]
            self._own.keep_only(index.spark, live_paths, time.monotonic())

    def _note_as_own(self, index: TransactionalTable, folders: Iterable[str]) -> None:
        """Track only this job's committed writes for cleanup, so in-flight writes are never treated as superseded."""
        for folder in folders:
            self._own.made(index.write_path(folder))
            self._own.made(self._data_path(committed.parse_write_id(folder)))

    def _commit_backfill(
        self,
        index: TransactionalTable,
        snapshot: TableVersion,
        seq_ranges: dict,
        added: Iterable[str],
        removed: list[str],
    ) -> None:
        high_water_mark = max(
            *(last for _, last in seq_ranges.values()),
            snapshot.notes.get(_BACKFILLED, -(2**63)),
        )
        metadata = {_LAST_BACKFILL: snapshot.commits, _BACKFILLED: high_water_mark}
        read_set = archive_index.get_index_partitions(snapshot, seq_ranges)
        tiers = dict.fromkeys(
            added, max((snapshot.folders[folder] + 1 for folder in removed), default=0)
        )
        index.commit(
            snapshot,
            tiers,
            removed,
            metadata,
            lambda latest: archive_index.get_index_partitions(latest, seq_ranges)
            == read_set,
        )

    def _data_path(self, write_id: str) -> str:
        return f"{self.path}/{WRITE}={write_id}"


def quote_archive(path: str, **settings) -> SymbolArchive:
    """Return the archive of enriched quotes at ``path``."""
    return SymbolArchive(path, ENRICHED_QUOTE, **settings)


def bar_archive(path: str, **settings) -> SymbolArchive:
    """Return the archive of bars at ``path``."""
    return SymbolArchive(path, BAR, **settings)


def trend_archive(path: str, **settings) -> SymbolArchive:
    """Return the archive of bars and their running trend metrics at ``path``."""
    return SymbolArchive(path, BAR | BAR_TRENDS, **settings)


def _get_unpartitioned_folders(version: TableVersion) -> list[str]:
    return [
        folder for folder, tier in version.folders.items() if tier == _UNPARTITIONED
    ]


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_utc_date("received_at"))


def _get_daily_seq_ranges(df: DataFrame) -> dict[date, tuple[int, int]]:
    """Return the min and max ``seq`` per day. Safe to collect, as there is only one row per day."""
    return {
        day: (first, last)
        for day, first, last in df.groupBy("day")
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    }


def _count_rows_per_symbol_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*SYMBOL_DAY_KEY).agg(F.count("*").alias("missing"))
