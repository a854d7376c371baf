"""Export archives as plain Parquet tables, partitioned by day, that any reader can open.

    <root>/<table>/day=2024-02-27/*.parquet
    <root>/_aside/

Each partition has a manifest with its row count and checksum from the archive index. A refresh compares
these without scanning data and rewrites only the partitions that differ; compaction does not affect them.
New partitions are staged and then renamed into place, so a refresh never exposes duplicate rows. An
interrupted refresh may leave a partition stale or missing until the next one.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.sources import catalog, files
from marketlens.sources.archive import SymbolArchive

_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class RefreshedDay:
    """A day partition changed by a refresh, with its row counts before and after."""

    day: date
    rows_before: int
    rows: int


class ArchiveExport:
    """Exports an archive to ``<root>/<table>``, optionally registering it as ``name`` in the session catalog."""

    def __init__(
        self,
        spark: SparkSession,
        archive: SymbolArchive,
        root: str,
        table: str,
        name: str | None = None,
    ):
        self.spark = spark
        self.archive = archive
        self.name = name
        self.path = f"{root}/{table}"
        self._aside = f"{root}/_aside/{table}"
        self.fields = archive.columns | {"day": "date"}
        self._made_in_this_run: set[str] = set()

    def refresh(self) -> list[RefreshedDay]:
        """Sync the export with the archive's latest commit and return the changed day partitions."""
        version = self.archive.index(self.spark).version()
        entries_by_day = self.archive.entries(self.spark, version=version).groupBy(
            "day"
        )
        # Safe to collect: there is only one row per calendar day.
        source_stats = {
            day: list(summary)
            for day, *summary in entries_by_day.agg(
                F.sum("rows"), F.bit_xor("checksum")
            ).collect()
        }
        manifests = {day: self._contents(day) for day in self.days()}
        target_stats = {day: manifest["summary"] for day, manifest in manifests.items()}
        changed_days = sorted(
            day
            for day in source_stats.keys() | target_stats.keys()
            if source_stats.get(day) != target_stats.get(day)
        )

        refresh_id = uuid.uuid4().hex
        staging_path = f"{self._aside}/new-{refresh_id}"
        self._made_in_this_run.add(refresh_id)
        if changed_days:
            df = self.archive.read(
                self.spark, changed_days, version=version
            ).withColumn("day", to_utc_date("received_at"))
            sorted_df = df.hint("rebalance", "day").sortWithinPartitions(
                "day", "symbol", "seq"
            )
            sorted_df.write.partitionBy("day").parquet(staging_path)
            try:
                for day in changed_days:
                    self._swap(
                        day,
                        manifests.get(day),
                        staging_path,
                        {"summary": source_stats.get(day), "refresh": refresh_id},
                    )
            finally:
                files.remove_folder(self.spark, staging_path)
        if self.name:
            catalog.register_table(
                self.spark, self.name, self.path, self.fields, ["day"]
            )
        return [
            RefreshedDay(
                day, target_stats.get(day, [0])[0], source_stats.get(day, [0])[0]
            )
            for day in changed_days
        ]

    def days(self) -> list[date]:
        """List the exported day partitions."""
        partition_specs = (
            name.partition("=") for name in files.list_folder(self.spark, self.path)
        )
        return [
            date.fromisoformat(value)
            for key, _, value in partition_specs
            if key == "day"
        ]

    def read(self) -> DataFrame:
        """Read the full export as a plain Parquet table."""
        return files.read_table(self.spark, self.path, self.fields)

    def read_day(self, day: date) -> DataFrame:
        """Read one day partition without opening files in any other."""
        paths = [self._folder(day)] if day in self.days() else []
        return files.read_folders(self.spark, paths, self.fields, basePath=self.path)

    def unused_folders(self) -> list[str]:
        """List deletable folders: replaced partitions from earlier runs and staging folders from crashed runs."""
        return [
            f"{self._aside}/{name}"
            for name in files.list_folder(self.spark, self._aside)
        ]

    def _swap(
        self,
        day: date,
        old_manifest: dict | None,
        staging_path: str,
        new_manifest: dict,
    ) -> None:
        staged_partition = f"{staging_path}/day={day}"
        backup_path = f"{self._aside}/old-{day}-{new_manifest['refresh']}"
        if new_manifest["summary"]:
            files.create_text(
                self.spark,
                f"{staged_partition}/{_MANIFEST_FILE}",
                json.dumps(new_manifest),
            )
        if old_manifest:
            files.move(self.spark, self._folder(day), backup_path)
        if new_manifest["summary"]:
            files.move(self.spark, staged_partition, self._folder(day))
        if old_manifest and old_manifest["refresh"] in self._made_in_this_run:
            files.remove_folder(self.spark, backup_path)

    def _contents(self, day: date) -> dict:
        if not files.exists(
            self.spark, manifest_path := f"{self._folder(day)}/{_MANIFEST_FILE}"
        ):
            raise ValueError(
                f"{self._folder(day)} was not written by an export; export to another folder."
            )
        return json.loads(files.read_text(self.spark, manifest_path))

    def _folder(self, day: date) -> str:
        return f"{self.path}/day={day}"
