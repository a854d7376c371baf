"""Per-file overhead dominates in archives with many symbols, so days and batches must not multiply the file count."""

from dataclasses import replace
from datetime import timedelta
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from marketlens.operators import payloads
from marketlens.schemas import BAR, BARS
from marketlens.session import with_defaults
from marketlens.sources.archive import bar_archive
from marketlens.sources.exports import ArchiveExport, RefreshedDay
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import relays
from marketlens.streaming.job import ONCE
from marketlens.streaming.paths import MarketPath
from tests.support import MARKET_OPEN, assert_same_rows, bars_table, collect_values

SYMBOL_COUNT = 40
DAYS = [MARKET_OPEN.date() + timedelta(days=offset) for offset in range(3)]


def make_bars_for_days(spark, day_offsets, rows=1):
    """Build ``rows`` bars per symbol for each day offset, in input order."""
    timestamps = [
        MARKET_OPEN + timedelta(days=offset)
        for offset in day_offsets
        for _ in range(rows)
    ]
    return bars_table(
        spark,
        [
            {"symbol": f"S{n}", "received_at": ts}
            for ts in timestamps
            for n in range(SYMBOL_COUNT)
        ],
    )


def files_per_symbol(spark, archive):
    return collect_values(archive.inventory(spark), "files", order="symbol")


def test_sparse_days_share_one_file_per_symbol(spark, tmp_path):
    archive = bar_archive(str(tmp_path), least_day_rows=SYMBOL_COUNT)
    bars = make_bars_for_days(spark, [0, 1, 2])

    archive.append_batch(bars, 0)

    assert (
        files_per_symbol(spark, archive) == [1] * SYMBOL_COUNT
        and len(archive.read(spark).inputFiles()) == SYMBOL_COUNT
    )
    assert_same_rows(archive.read(spark), bars)
    assert collect_values(archive.read(spark, days=[DAYS[1]]), "seq") == list(
        range(SYMBOL_COUNT, 2 * SYMBOL_COUNT)
    )


def test_days_with_enough_rows_per_symbol_get_separate_partitions(spark, tmp_path):
    archive = bar_archive(str(tmp_path), least_day_rows=SYMBOL_COUNT)

    archive.append(make_bars_for_days(spark, [0, 1], rows=4))

    assert files_per_symbol(spark, archive) == [2] * SYMBOL_COUNT


def test_corruption_is_detected_without_sidecar_checksum_file(spark, tmp_path):
    archive = bar_archive(str(tmp_path))
    archive.append(bars_table(spark, [{"seq": 5}]))
    (file,) = tmp_path.glob("write_id=*/*/symbol_key=A/*")

    # Simulate corruption by flipping one bit of the stored seq, which leaves the file well-formed.
    content = bytearray(file.read_bytes())
    chunk = pq.read_metadata(file).row_group(0).column(0)
    content[chunk.data_page_offset + chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)

    with pytest.raises(Py4JJavaError, match="CRC checksum verification failed"):
        archive.read(spark).collect()


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    key = "marketlens.test.default"
    first_context = with_defaults(spark, {key: "on"})

    first_context.__enter__()
    with with_defaults(spark, {key: "on"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "on"

    assert spark.conf.get(key, None) is None


def test_export_of_sparse_days_reads_one_file_per_symbol_and_partitions_by_day(
    spark, tmp_path
):
    archive = bar_archive(str(tmp_path / "archive"), least_day_rows=SYMBOL_COUNT)
    bars = make_bars_for_days(spark, [0, 1, 1, 2])
    export = ArchiveExport(spark, archive, str(tmp_path / "export"), "bars")

    archive.append_batch(bars.filter(f"seq < {2 * SYMBOL_COUNT}"), 0)
    assert len(archive.read(spark, DAYS).inputFiles()) == SYMBOL_COUNT
    assert export.refresh() == [RefreshedDay(day, 0, SYMBOL_COUNT) for day in DAYS[:2]]
    archive.append_batch(bars.filter(f"seq >= {2 * SYMBOL_COUNT}"), 1)
    archive.compact(spark)

    assert export.refresh() == [
        RefreshedDay(DAYS[1], SYMBOL_COUNT, 2 * SYMBOL_COUNT),
        RefreshedDay(DAYS[2], 0, SYMBOL_COUNT),
    ]
    assert_same_rows(export.read().drop("day"), bars)
    assert collect_values(export.read_day(DAYS[0]), "seq") == list(range(SYMBOL_COUNT))


def test_compaction_merges_sparse_days_into_one_file_per_symbol(spark, tmp_path):
    archive = bar_archive(str(tmp_path), least_day_rows=SYMBOL_COUNT)
    bars = make_bars_for_days(spark, [0, 0, 1])
    archive.append_batch(bars.filter(f"seq < {SYMBOL_COUNT}"), 0)
    archive.append_batch(bars.filter(f"seq >= {SYMBOL_COUNT}"), 1)

    archive.compact(spark)

    assert files_per_symbol(spark, archive) == [1] * SYMBOL_COUNT
    assert_same_rows(archive.read(spark), bars)


def test_relay_archives_backlog_of_sparse_days_in_one_file_per_symbol(spark, tmp_path):
    pipeline = MarketPath(spark, BARS, str(tmp_path))
    bars = make_bars_for_days(spark, [0, 1, 2])
    pipeline.archive.least_day_rows = SYMBOL_COUNT
    pipeline.raw.publish(payloads.encode(bars, BAR))

    pipeline.start_relay(ONCE).wait()

    assert files_per_symbol(spark, pipeline.archive) == [1] * SYMBOL_COUNT
    assert_same_rows(payloads.decode_bars(pipeline.processed.read(spark)), bars)


def test_relay_partitions_by_symbol_once_per_backlog(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlens.sources.archive.MANY_SYMBOLS", SYMBOL_COUNT - 1)
    pipeline = MarketPath(spark, BARS, str(tmp_path))
    bars = make_bars_for_days(spark, [0, 1], rows=3)
    pipeline.raw.publish(payloads.encode(bars, BAR))

    pipeline.start_relay(replace(ONCE, step_messages=2 * SYMBOL_COUNT)).wait()

    assert (
        len(list(tmp_path.glob("archive/write_id=*/*/symbol_key=S*/*.parquet")))
        == SYMBOL_COUNT
    )
    assert not any(
        "symbol_key=bucket" in file
        for file in pipeline.archive.read(spark).inputFiles()
    )
    assert_same_rows(pipeline.archive.read(spark), bars)


def test_partial_backlog_is_readable_and_partitioned_by_symbol_after_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("marketlens.sources.archive.MANY_SYMBOLS", SYMBOL_COUNT - 1)
    archive = bar_archive(str(tmp_path))
    bars = make_bars_for_days(spark, [0], rows=2)
    archive.append_batch(bars.filter(f"seq < {SYMBOL_COUNT}"), 0, more_waiting=True)
    assert collect_values(archive.read_symbol(spark, "S1"), "seq") == [1]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "_merge", lambda *_, **__: 1 / 0)
        archive.append_batch(bars.filter(f"seq >= {SYMBOL_COUNT}"), 1)
    bar_archive(str(tmp_path)).append_batch(bars.filter(f"seq >= {SYMBOL_COUNT}"), 1)

    assert (
        files_per_symbol(spark, archive) == [1] * SYMBOL_COUNT
        and len(archive.read(spark).inputFiles()) == SYMBOL_COUNT
    )
    assert_same_rows(archive.read(spark), bars)


def test_relay_decodes_large_batch_once_for_both_sinks(spark, tmp_path, monkeypatch):
    pipeline = MarketPath(spark, BARS, str(tmp_path))
    bars = make_bars_for_days(spark, [0])
    pipeline.raw.publish(payloads.encode(bars, BAR))
    decoded_dfs = []
    original_decode = relays.archived_form
    barrier = Barrier(2, timeout=120)

    def decode_spy(records, kind):
        decoded_dfs.append(original_decode(records, kind))
        return decoded_dfs[-1]

    def with_barrier(write):
        def wait_and_write(*args, **kwargs):
            barrier.wait()
            write(*args, **kwargs)

        return wait_and_write

    monkeypatch.setattr(relays, "SHARED_STEP_MESSAGES", SYMBOL_COUNT, raising=False)
    monkeypatch.setattr(relays, "archived_form", decode_spy)
    monkeypatch.setattr(
        pipeline.archive, "append_batch", with_barrier(pipeline.archive.append_batch)
    )
    monkeypatch.setattr(FolderTopic, "publish", with_barrier(FolderTopic.publish))

    pipeline.start_relay(ONCE).wait()

    assert [df.storageLevel.useMemory for df in decoded_dfs] == [False]
    assert_same_rows(pipeline.archive.read(spark), bars)
    assert_same_rows(payloads.decode_bars(pipeline.processed.read(spark)), bars)
