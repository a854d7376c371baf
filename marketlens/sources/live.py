"""Parquet tables written by streaming jobs and readable concurrently, by path or by catalog name.

Spark retries an incomplete batch with the same id and the same input. Writes to these tables are
idempotent per batch id, so retries never produce duplicate rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import Fields
from marketlens.sources import catalog, files

BATCH = "batch_id"
# Retain superseded folders for this many batches so that in-flight reads can finish.
GRACE_BATCHES = 10
FAN_IN = 8
# Skip compaction above this combined folder size: it gains little and would stall the job.
MOST_MERGED_BYTES = 4 * 2**30
_SPAN = "batches"
_PROVISIONAL = "provisional"


class _Span(NamedTuple):
    """The inclusive range of batch ids stored in one folder."""

    first: int
    last: int
    is_provisional: bool = False

    @classmethod
    def named(cls, folder: str) -> "_Span":
        first, last = folder.partition("=")[2].split("_")
        return (
            cls(int(first), int(first), True)
            if last == _PROVISIONAL
            else cls(int(first), int(last))
        )

    def __str__(self) -> str:
        return f"{self.first}_{_PROVISIONAL if self.is_provisional else self.last}"


class LiveTable:
    """An append-only table that uses tiered compaction to keep its folder count low.

    Each folder is committed atomically and named after its batch range. Every ``fan_in`` batches are
    compacted into one folder, every ``fan_in`` of those into another, and so on, so both the folder count
    and write amplification grow logarithmically with the number of batches. A compacted folder supersedes
    its inputs, which are later deleted if this run wrote them and otherwise reported by ``unused_folders``.

    Within a folder, rows are partitioned by the optional ``partition`` column. If ``name`` is set, the
    current rows are exposed as a view to every session that shares the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        partition: str | None = None,
        name: str | None = None,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("A merge takes at least two folders.")
        self.spark = spark
        self.path = path
        self.fields = fields
        self.name = name
        self.fan_in = fan_in
        self._partitions = [partition] if partition else []
        self._stored = fields | {BATCH: "bigint"}
        self._own = files.FolderCleaner(GRACE_BATCHES)
        self._sizes = {}
        self._declare()

    def append(self, rows: DataFrame, batch_id: int, provisional: bool = False) -> None:
        """Append a batch idempotently. ``provisional`` rows are visible until the final batch replaces them.

        Only the latest batch can be retried. An older id means the job has lost its checkpoint.
        """
        span = _Span(batch_id, batch_id, provisional)
        active_spans = self._spans()
        if batch_id < _next_batch_id(active_spans) - 1:
            raise ValueError(
                f"{self.path} is past batch {batch_id}, so it belongs to another checkpoint."
            )
        if span not in active_spans and batch_id >= _next_batch_id(active_spans):
            self._write(
                rows.select(*self.fields, F.lit(batch_id).cast("bigint").alias(BATCH)),
                span,
            )
        if not provisional:
            self._merge_before(batch_id)
        self._declare()
        self._own.keep_only(self.spark, map(self._folder, self._spans()), batch_id)

    def next_batch(self) -> int:
        """Return the next expected batch id."""
        return _next_batch_id(self._spans())

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those preceding ``before``, which must be the latest or the next batch id."""
        return self.read_with_batch(before).drop(BATCH)

    def read_with_batch(self, before: int | None = None) -> DataFrame:
        """Read the rows as stored, including the ``batch_id`` column."""
        return self._load(self._spans(before))

    def newest_rows(self) -> DataFrame:
        """Read the rows of the latest batch, which has not been compacted yet."""
        return self._load(self._spans()[-1:]).drop(BATCH)

    def earlier_rows(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read rows from earlier batches, pruned to the integer partition values present in ``like``."""
        # Partitions are time periods, so there are few enough distinct values to collect.
        partition_dirs = {
            f"{self._partitions[0]}={row[0]}"
            for row in like.select(*self._partitions).distinct().collect()
        }
        folders = map(self._folder, self._spans(batch_id))
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in partition_dirs & set(files.list_folder(self.spark, folder))
        ]
        return self._scan(paths).drop(BATCH)

    def unused_folders(self) -> list[str]:
        """List superseded folders. Delete them only after any in-flight reads of them have finished."""
        return sorted(map(self._folder, set(self._listed()) - set(self._spans())))

    def _listed(self) -> list[_Span]:
        return [
            _Span.named(name)
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(f"{_SPAN}=")
        ]

    def _spans(self, before: int | None = None) -> list[_Span]:
        active_spans = []
        for span in sorted(
            self._listed(),
            key=lambda span: (span.first, -span.last, span.is_provisional),
        ):
            if (not active_spans or span.first > active_spans[-1].last) and (
                before is None or span.last < before
            ):
                active_spans.append(span)
        if before is not None and _next_batch_id(active_spans) != before:
            raise FileNotFoundError(
                f"{self.path} lacks batch {before - 1}, which batch {before} starts from."
            )
        return active_spans

    def _folder(self, span: _Span) -> str:
        return f"{self.path}/{_SPAN}={span}"

    def _load(self, spans: Sequence[_Span]) -> DataFrame:
        return self._scan([self._folder(span) for span in spans])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        rows = files.read_folders(
            self.spark, paths, self._stored | {_SPAN: "string"}, basePath=self.path
        )
        return rows.select(*self._stored)

    def _write(self, rows: DataFrame, span: _Span) -> None:
        staging_path = files.make_staging_path(self._folder(span))
        rows.write.partitionBy(*self._partitions).parquet(staging_path)
        if files.commit_staged_path(self.spark, staging_path, self._folder(span)):
            self._own.made(self._folder(span))

    def _merge_before(self, batch_id: int) -> None:
        """Compact earlier batches. The latest is excluded because retrying it needs the prior table state."""
        tier_width = 1
        while tier_width * self.fan_in <= batch_id:
            tier_width *= self.fan_in
        while tier_width > 1:
            eligible_spans = [
                span
                for span in self._spans()
                if span.last < batch_id - batch_id % tier_width
            ]
            for group in [
                list(spans)
                for _, spans in groupby(
                    eligible_spans, lambda span: span.first // tier_width
                )
            ]:
                if len(group) > 1 and self._is_worth_merging(group):
                    compacted_df = self._reduced(self._load(group)).hint(
                        "rebalance", *self._partitions
                    )
                    self._write(compacted_df, _Span(group[0].first, group[-1].last))
            tier_width //= self.fan_in

    def _is_worth_merging(self, spans: list[_Span]) -> bool:
        sizes = {
            span: self._sizes.pop(span, None)
            or files.get_size_bytes(self.spark, self._folder(span))
            for span in spans
        }
        if sum(sizes.values()) <= MOST_MERGED_BYTES:
            return True
        self._sizes |= sizes
        return False

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return rows

    def _reduced_query(self, rows: str) -> str:
        return rows

    def _declare(self) -> None:
        """Register a table over all folders and an atomically replaceable view over the active ones."""
        if self.name:
            base_table = f"{self.name}_{_SPAN}"
            columns = ", ".join(f"`{field}`" for field in self.fields)
            fields = self._stored | {_SPAN: "string"}
            active_spans_sql = (
                ", ".join(catalog.quoted(str(span)) for span in self._spans()) or "NULL"
            )
            catalog.register_table(
                self.spark, base_table, self.path, fields, [_SPAN, *self._partitions]
            )
            subquery = self._reduced_query(
                f"SELECT * FROM {base_table} WHERE {_SPAN} IN ({active_spans_sql})"
            )
            catalog.register_view(
                self.spark, self.name, self.path, f"SELECT {columns} FROM ({subquery})"
            )


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging row versions across batches, expressed in SQL so that a view can apply them.

    Rows are grouped by the ``groups`` expressions. ``fold`` returns the aggregate expression for each other column.
    """

    groups: Sequence[str]
    fold: Callable[[str], str]

    def __call__(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions, preserving the input columns, which must include ``batch_id``."""
        merged_df = versions_df.groupBy(*map(F.expr, self.groups)).agg(
            *map(F.expr, self._folds(versions_df.columns))
        )
        # A global aggregation returns one row even for empty input.
        return merged_df.filter(F.isnotnull(BATCH)).select(*versions_df.columns)

    def query(self, subquery: str, columns: Sequence[str]) -> str:
        """Build the SQL that applies the same merge to ``subquery``."""
        select_list = ", ".join(
            [*(name for name in columns if name in self.groups), *self._folds(columns)]
        )
        group_by_clause = f"GROUP BY {', '.join(self.groups)}" if self.groups else ""
        return f"SELECT * FROM (SELECT {select_list} FROM ({subquery}) {group_by_clause}) WHERE {BATCH} IS NOT NULL"

    def _folds(self, columns: Sequence[str]) -> list[str]:
        return [
            f"{self.fold(name)} AS `{name}`"
            for name in columns
            if name not in self.groups
        ]


class UpsertTable(LiveTable):
    """A merge-on-read live table in which each batch writes only the keys that changed.

    ``merge`` reduces row versions to the current rows, each keeping the ``batch_id`` of one of its versions.
    It runs during compaction and on read, whether by path or by ``name`` from any session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        merge: MergeSpec,
        name: str | None = None,
        fan_in: int = FAN_IN,
    ):
        self.merge = merge
        super().__init__(spark, path, fields, name=name, fan_in=fan_in)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or update a batch's rows."""
        self.append(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state preceding ``before``, which must be the latest or the next batch id."""
        spans = self._spans(before)
        return (
            self.merge(self._load(spans)) if len(spans) > 1 else self._load(spans)
        ).select(*self.fields)

    def _is_worth_merging(self, spans: list[_Span]) -> bool:
        return True

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).select(*self._stored)

    def _reduced_query(self, rows: str) -> str:
        return self.merge.query(rows, list(self._stored))


class SnapshotTable:
    """A small table, such as a job's counters, that each batch rewrites in full."""

    def __init__(self, spark: SparkSession, path: str, fields: Fields):
        self.spark = spark
        self.path = path
        self.fields = fields
        self._own = files.FolderCleaner(GRACE_BATCHES)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write the snapshot for the end of a batch, unless it already exists."""
        folder = self._folder(batch_id)
        if not files.exists(self.spark, folder):
            rows.select(*self.fields).write.parquet(
                staging_path := files.make_staging_path(folder)
            )
            if files.commit_staged_path(self.spark, staging_path, folder):
                self._own.made(folder)
        self._own.keep_only(self.spark, [self._folder(batch_id - 1), folder], batch_id)

    def next_batch(self) -> int:
        """Return the next expected batch id."""
        name_parts = (
            name.partition("=") for name in files.list_folder(self.spark, self.path)
        )
        return max(
            (int(batch_id) + 1 for key, _, batch_id in name_parts if key == BATCH),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self.before(self.next_batch())

    def before(self, batch_id: int) -> DataFrame:
        """Read the snapshot preceding a batch. If it is missing, fail rather than restart from empty state."""
        return files.read_folders(
            self.spark, [self._folder(batch_id - 1)] if batch_id else [], self.fields
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


def latest_by(*key: str) -> MergeSpec:
    """Return a merge spec that keeps the latest row per key. Keys must be unique within a batch."""
    return MergeSpec(key, lambda name: f"max_by(`{name}`, {BATCH})")


def _next_batch_id(spans: Sequence[_Span]) -> int:
    return max((span.last + 1 for span in spans if not span.is_provisional), default=0)
