"""Tests for archive file pruning, compaction during streaming writes, and plain Parquet export."""

from datetime import timedelta

import duckdb
import pytest

from marketlens.sources import files
from marketlens.sources.archive import bar_archive
from marketlens.sources.archive_index import get_covering_paths
from marketlens.sources.exports import ArchiveExport, RefreshedDay
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bars_table,
    ruined,
    collect_values,
)

DAYS = [MARKET_OPEN.date() + timedelta(days=offset) for offset in range(3)]


def bars(spark, seqs, **changes):
    """Build bars with symbol A for even ``seq`` and B for odd, at a day offset of ``seq // 10``."""
    rows = [
        {
            "seq": n,
            "symbol": "AB"[n % 2],
            "received_at": MARKET_OPEN + timedelta(days=n // 10),
        }
        for n in seqs
    ]
    return bars_table(spark, [row | changes for row in rows])


def data_files(archive_dir, but=None):
    return [
        file
        for file in archive_dir.glob("write_id=*/*/*/*.parquet")
        if f"period={but}" not in file.parts
    ]


def test_single_day_operations_prune_other_partitions(spark, tmp_path):
    archive = bar_archive(str(tmp_path), least_day_rows=3)
    archive.append(bars(spark, [0, 1, 2, 10, 11, 12, 20, 21, 22]))

    with ruined(
        [
            *data_files(tmp_path, but=DAYS[1]),
            *tmp_path.glob(f"index/*/period={DAYS[0]}/*.parquet"),
        ]
    ):
        assert collect_values(archive.read(spark, days=[DAYS[1]]), "seq") == [
            10,
            11,
            12,
        ]
        assert collect_values(
            archive.fill_gaps(bars(spark, [11, 13])), "symbol", "missing", order="day"
        ) == [("B", 1)]
        archive.replace_days(bars(spark, [14]))
        archive.compact(spark, days=[DAYS[1]])
    with ruined(data_files(tmp_path, but=DAYS[1])):
        assert collect_values(archive.read(spark, seq_range=(3, 13)), "seq") == [11, 13]

    assert collect_values(archive.read(spark), "seq") == [
        0,
        1,
        2,
        11,
        13,
        14,
        20,
        21,
        22,
    ]


def test_fill_gaps_from_partial_day_replay_preserves_earlier_rows(spark, tmp_path):
    archive = bar_archive(str(tmp_path))
    archive.append(bars(spark, [1, 2, 4], symbol="A"))

    report_counts = [
        archive.fill_gaps(bars(spark, [2, 3, 4], symbol="A")).count() for _ in range(2)
    ]

    assert report_counts == [1, 0] and collect_values(archive.read(spark), "seq") == [
        1,
        2,
        3,
        4,
    ]


def test_one_path_covers_full_write_regardless_of_symbol_count(spark, tmp_path):
    archive = bar_archive(str(tmp_path))
    archive.append(bars_table(spark, [{"symbol": f"S{n}"} for n in range(40)]))

    assert (
        len(get_covering_paths(archive.entries(spark))) == 1
        and archive.read(spark).count() == 40
    )


def test_job_compacts_bucketed_batches_and_deletes_only_its_own_files(spark, tmp_path):
    def open_archive():
        return bar_archive(str(tmp_path), fan_in=2, symbol_buckets=1, grace_seconds=0)

    open_archive().append_batch(bars(spark, [0, 1]), 0)
    previous_run_files = data_files(tmp_path)
    archive = open_archive()
    assert len(previous_run_files) == 1 and collect_values(
        archive.read_symbol(spark, "B"), "seq"
    ) == [1]
    for batch_id, seqs in enumerate([[2, 3], [4, 5], [6, 7], [], [10, 11]], 1):
        archive.append_batch(bars(spark, seqs), batch_id)

    assert collect_values(archive.read(spark), "seq") == [*range(8), 10, 11]
    remaining_partitions = sorted(
        file.parent.name for file in set(data_files(tmp_path)) - set(previous_run_files)
    )
    assert remaining_partitions == [
        "symbol_key=A",
        "symbol_key=B",
        "symbol_key=bucket0",
    ]
    assert [
        path for path in archive.unused_folders(spark) if "/index/" not in path
    ] == [str(previous_run_files[0].parents[2])]


def test_export_refreshes_only_changed_days_without_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = bar_archive(str(tmp_path / "archive"), least_day_rows=0)
    root = tmp_path / "export"

    def read_exported_seqs():
        return [
            seq
            for (seq,) in duckdb.sql(
                f"SELECT seq FROM '{root}/bars/**/*.parquet' ORDER BY 1"
            ).fetchall()
        ]

    archive.append(bars(spark, [0, 2, 10], symbol=""))
    export = ArchiveExport(spark, archive, str(root), "bars", "exported_bars")
    assert export.refresh() == [
        RefreshedDay(DAYS[0], 0, 2),
        RefreshedDay(DAYS[1], 0, 1),
    ]

    archive.append(bars(spark, [12, 20], symbol=""))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "move",
            lambda *paths, move=files.move: (
                1 / 0 if "/new-" in paths[1] else move(*paths)
            ),
        )
        export.refresh()
    with ruined(
        [
            *root.glob(f"bars/day={DAYS[0]}/*.parquet"),
            *tmp_path.glob(f"archive/*/*{DAYS[0]}/*/*.parquet"),
        ]
    ):
        assert [change.day for change in export.refresh()] == DAYS[1:]
        assert collect_values(export.read_day(DAYS[1]), "seq") == [10, 12]
        assert collect_values(
            spark.table("exported_bars").filter(f"day = '{DAYS[2]}'"), "seq"
        ) == [20]
    archive.compact(spark)
    assert export.refresh() == [] and read_exported_seqs() == [0, 2, 10, 12, 20]

    archive.replace_days(bars(spark, [0, 2], symbol="", volume=7.0))
    restarted_export = ArchiveExport(spark, archive, str(root), "bars", "exported_bars")
    assert restarted_export.refresh() == [
        RefreshedDay(DAYS[0], 2, 2)
    ] and read_exported_seqs() == [0, 2, 10, 12, 20]
    assert_same_rows(spark.table("exported_bars").drop("day"), archive.read(spark))
    assert any(
        f"old-{DAYS[0]}" in folder for folder in restarted_export.unused_folders()
    )


def test_export_rejects_unmanaged_directories(spark, tmp_path):
    (tmp_path / f"bars/day={DAYS[0]}").mkdir(parents=True)

    with pytest.raises(ValueError, match="not written by an export"):
        ArchiveExport(
            spark, bar_archive(str(tmp_path / "archive")), str(tmp_path), "bars"
        ).refresh()
