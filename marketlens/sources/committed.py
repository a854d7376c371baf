"""Parquet tables with a commit log, supporting concurrent appends and rewrites.

Data files are immutable. Each write goes to a new folder with one subfolder per partition value, and
becomes visible only when a numbered commit adds those subfolders. The same commit lists the ones they
replace, so a crash at any point leaves either the old rows or the new, and in-flight readers keep a
consistent snapshot. Nothing is deleted; ``unused_folders`` lists the paths that can be cleaned up.

    <path>/_commits/7.json
    <path>/write=<id>/<partition>=<value>/*.parquet

Concurrent writers are safe on file systems where a rename does not overwrite, such as HDFS.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import Fields
from marketlens.session import with_defaults
from marketlens.sources import files

# Every Nth commit is a full snapshot of the table state, which bounds log replay.
FULL_LIST_EVERY = 20
# Per-file overhead dominates when a small batch spans many partitions, so keep AQE from coalescing
# the write into a single task.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
_WRITE = "write"


class ConcurrentModificationError(RuntimeError):
    """Another writer modified data that this transaction read. Nothing was committed; retry the operation."""


@dataclass
class TableVersion:
    """Table state after ``commits`` commits: active folders with writer-assigned tiers, and metadata (``notes``)."""

    commits: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def folders_of(self, partition_values: Iterable[str]) -> list[str]:
        """Return the active folders for the given partition values."""
        value_set = set(partition_values)
        return [
            folder for folder in self.folders if partition_value(folder) in value_set
        ]

    def crowded_tier(self, fan_in: int) -> tuple[int, list[str]]:
        """Return the lowest tier with ``fan_in`` or more folders in a partition, and all such folders, if any."""
        groups = defaultdict(list)
        for folder, tier in self.folders.items():
            groups[tier, partition_value(folder)].append(folder)
        candidates = [
            (tier, folders)
            for (tier, _), folders in groups.items()
            if len(folders) >= fan_in
        ]
        lowest_tier = min((tier for tier, _ in candidates), default=0)
        return lowest_tier, [
            folder
            for tier, folders in candidates
            if tier == lowest_tier
            for folder in folders
        ]

    def apply(self, commit: dict) -> None:
        """Apply a commit to this version in place."""
        for folder in commit["removed"]:
            self.folders.pop(folder, None)
        self.folders |= commit["added"]
        self.notes |= commit["notes"]
        self.commits += 1


def new_write_id() -> str:
    """Generate a unique write ID."""
    return f"w{uuid.uuid4().hex}"


def parse_write_id(folder: str) -> str:
    """Extract the write ID from a table-relative folder path."""
    return folder.partition("/")[0].partition("=")[2]


def partition_value(folder: str) -> str:
    """Extract the partition value from a folder path."""
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class TransactionalTable:
    """Parquet table with a commit log. ``fields`` includes the ``partition`` column, whose values must be path-safe."""

    spark: SparkSession
    path: str
    fields: Fields
    partition: str

    def version(self) -> TableVersion:
        """Return the table state as of the latest commit."""
        upper_bound = 1
        while files.exists(self.spark, self._commit_path(upper_bound - 1)):
            upper_bound *= 2
        num_commits = bisect_left(
            range(upper_bound),
            True,
            key=lambda n: not files.exists(self.spark, self._commit_path(n)),
        )
        version = TableVersion(
            max(num_commits - 1, 0) // FULL_LIST_EVERY * FULL_LIST_EVERY
        )
        for number in range(version.commits, num_commits):
            version.apply(
                json.loads(files.read_text(self.spark, self._commit_path(number)))
            )
        return version

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given folders (all active folders by default), adding a ``folder`` column."""
        paths = [
            f"{self.path}/{folder}"
            for folder in (self.version().folders if folders is None else folders)
        ]
        df = files.read_folders(
            self.spark, paths, self.fields | {_WRITE: "string"}, basePath=self.path
        )
        return df.select(*self.fields, self._folder().alias("folder"))

    def write(self, rows: DataFrame, write_id: str | None = None) -> list[str]:
        """Stage rows without committing them and return the new partition folders."""
        write_folder = f"{_WRITE}={write_id or new_write_id()}"
        with with_defaults(self.spark, WRITE_SETTINGS):
            rows.select(*self.fields).write.partitionBy(self.partition).parquet(
                f"{self.path}/{write_folder}"
            )
        return [
            f"{write_folder}/{part}"
            for part in files.list_folder(self.spark, f"{self.path}/{write_folder}")
            if "=" in part
        ]

    def write_path(self, folder: str) -> str:
        """Return the root path of the write that produced a partition folder."""
        return f"{self.path}/{folder.partition('/')[0]}"

    def commit(
        self,
        base_version: TableVersion,
        added: dict[str, int],
        removed: Iterable[str] = (),
        notes: dict[str, int] | None = None,
        still_holds: Callable[[TableVersion], bool] = lambda version: True,
    ) -> None:
        """Atomically add and remove folders, using optimistic concurrency against ``base_version``.

        If another writer commits first, retry on the latest version, provided the removed folders are still
        active and ``still_holds`` accepts that version. Otherwise raise ``ConcurrentModificationError``.
        """
        version = base_version
        change = {"added": added, "removed": list(removed), "notes": notes or {}}
        while True:
            commit = change
            if version.commits % FULL_LIST_EVERY == 0:
                snapshot = TableVersion(0, dict(version.folders), dict(version.notes))
                snapshot.apply(change)
                commit = {
                    "added": snapshot.folders,
                    "removed": [],
                    "notes": snapshot.notes,
                }
            if files.create_text(
                self.spark, self._commit_path(version.commits), json.dumps(commit)
            ):
                return
            version = self.version()
            if not (
                version.folders.keys() >= set(change["removed"])
                and still_holds(version)
            ):
                raise ConcurrentModificationError(f"{self.path} was changed meanwhile.")

    def merge_tiers(
        self, apply_layout: Callable[[DataFrame], DataFrame], fan_in: int
    ) -> None:
        """Compact each group of ``fan_in`` or more same-tier folders in a partition into one of the next tier.

        If appends start at tier 0, both the folder count per partition and write amplification grow
        logarithmically with the number of appends. ``apply_layout`` lays out the compacted rows for writing.
        """
        while True:
            base_version = self.version()
            tier, old_folders = base_version.crowded_tier(fan_in)
            if not old_folders:
                return
            self.commit(
                base_version,
                dict.fromkeys(
                    self.write(apply_layout(self.read(old_folders))), tier + 1
                ),
                old_folders,
            )

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folder paths. Only delete them while no writer is active."""
        active_folders = self.version().folders
        write_folders = (
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(f"{_WRITE}=")
        )
        listed_folders = (
            f"{name}/{part}"
            for name in write_folders
            for part in files.list_folder(self.spark, f"{self.path}/{name}")
        )
        return [
            f"{self.path}/{folder}"
            for folder in listed_folders
            if folder.count("=") == 2 and folder not in active_folders
        ]

    def _folder(self) -> Column:
        return F.format_string(
            f"{_WRITE}=%s/{self.partition}=%s",
            _WRITE,
            F.col(self.partition).cast("string"),
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"
