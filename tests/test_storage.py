import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import payloads
from marketlens.operators.quotes import enrich, named
from marketlens.plans import storage
from marketlens.schemas import BAR, BARS, QUOTE
from marketlens.sources import committed, files, live, topics
from marketlens.sources.archive import bar_archive
from marketlens.sources.bar_tables import BarHistory, CandleTable
from marketlens.sources.captures import load
from marketlens.streaming.job import ONCE
from marketlens.streaming.paths import MarketPath
from marketlens.streaming.relays import fill_gaps
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bars_table,
    feed_time,
    collect_rows,
    ruined,
    table,
    collect_values,
)

COUNT_FIELDS = {"key": "string", "count": "bigint"}


def counts(spark, **values):
    return table(
        spark,
        COUNT_FIELDS,
        [{"key": key, "count": count} for key, count in values.items()],
    )


def test_each_symbol_round_trips_through_its_own_partition(spark, tmp_path):
    symbols = [
        "A",
        "a",
        "A ",
        "",
        "1",
        "A/B=%",
        "É",
        "L" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        "A.",
        None,
    ]
    bars_df = bars_table(spark, [{"symbol": symbol} for symbol in symbols])
    archive = bar_archive(str(tmp_path))

    archive.append(bars_df)

    assert_same_rows(archive.read(spark), named(bars_df))
    partition_dirs = {
        folder.name.lower() for folder in tmp_path.glob("write_id=*/*/symbol_key=*")
    }
    assert len(partition_dirs) == len(symbols) - 1
    assert collect_values(archive.read_symbol(spark, ""), "seq") == [3]
    assert archive.read_symbol(spark, "UNKNOWN").isEmpty()
    # Corrupt all other symbols' files so the read only succeeds with partition pruning.
    with ruined(tmp_path.glob("write_id=*/*/symbol_key=x*/*.parquet")):
        assert collect_values(archive.read_symbol(spark, "A"), "seq") == [0]


def test_replace_days_preserves_other_symbols_and_days(spark, tmp_path):
    tomorrow = MARKET_OPEN + timedelta(days=1)
    archive = bar_archive(str(tmp_path / "archive"))
    archive.replace_days(
        bars_table(
            spark, [{}, {}, {"received_at": tomorrow}, {"symbol": ""}, {"symbol": None}]
        )
    )
    archive.append(bars_table(spark, [{"seq": 7, "received_at": tomorrow}]))
    unaffected_files = set(archive.read(spark).inputFiles()) - set(
        archive.read_symbol(spark, "A").inputFiles()
    )

    for _ in range(2):
        archive.replace_days(bars_table(spark, [{"seq": 9}]))

    assert collect_values(archive.read(spark), "seq") == [2, 3, 7, 9]
    assert collect_values(archive.read_symbol(spark, ""), "seq") == [3]
    assert unaffected_files and unaffected_files < set(archive.read(spark).inputFiles())


def test_compaction_preserves_rows_and_merges_files(spark, awkward, awkward_capture):
    bars_by_symbol = {}
    for bar in awkward["minute_bars"]:
        bars_by_symbol.setdefault(bar["symbol"], []).append(bar)
    del bars_by_symbol[None]

    report = collect_rows(storage.bar_archive_compaction(spark, awkward_capture))

    assert {row["symbol"] for row in report} == set(bars_by_symbol)
    for row in report:
        bars = bars_by_symbol[row["symbol"]]
        assert (row["bars"], row["first_seq"], row["last_seq"]) == (
            len(bars),
            bars[0]["seq"],
            bars[-1]["seq"],
        )
        assert row["total_volume"] == sum(bar["volume"] or 0 for bar in bars)
        assert (row["files_before"], row["files_after"]) == (3, 1)


def test_compaction_splits_skewed_symbol_without_increasing_file_count(spark, tmp_path):
    archive = bar_archive(str(tmp_path / "scattered"))
    for start in (0, 100, 200, 300):
        archive.append(
            bars_table(
                spark, [{"seq": start + n} for n in range(50)] + [{"symbol": "B"}]
            )
        )
    before_df = archive.read(spark)

    archive.compact(spark, rows_per_file=70)

    assert_same_rows(archive.read(spark), before_df)
    skewed_file_count, sparse_file_count = collect_values(
        archive.inventory(spark), "files", order="symbol"
    )
    assert 1 < skewed_file_count <= 3 and sparse_file_count == 1
    compacted_files = set(archive.read(spark).inputFiles())
    archive.append(bars_table(spark, [{"seq": 999}]))
    archive.compact(spark, rows_per_file=70)
    assert compacted_files < set(archive.read(spark).inputFiles())


def test_archive_stays_consistent_across_streaming_compaction_backfill_and_crashes(
    spark, tmp_path, monkeypatch
):
    pipeline = MarketPath(spark, BARS, str(tmp_path))
    backfill_topic = topics.FolderTopic(str(tmp_path / "whole"))
    bars = [
        {"symbol": "AB"[n % 2], "received_at": MARKET_OPEN + timedelta(days=n // 4)}
        for n in range(12)
    ]
    messages_df = payloads.encode(bars_table(spark, bars), BAR)
    backfill_topic.publish(messages_df.filter("seq < 11"))

    def publish_and_relay(condition):
        pipeline.raw.publish(messages_df.filter(condition))
        pipeline.start_relay(ONCE).wait()

    def assert_unchanged_on_commit_failure(operation):
        seqs_before = collect_values(pipeline.archive.read(spark), "seq")
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                committed.TransactionalTable, "commit", lambda *_, **__: 1 / 0
            )
            operation()
        assert collect_values(pipeline.archive.read(spark), "seq") == seqs_before

    publish_and_relay("seq < 2")
    publish_and_relay("seq IN (2, 3, 4)")
    assert_unchanged_on_commit_failure(lambda: pipeline.archive.compact(spark))
    pipeline.archive.compact(spark)
    assert collect_values(
        pipeline.archive.inventory(spark), "files", order="symbol"
    ) == [1, 1]
    publish_and_relay("seq IN (5, 7, 8, 9)")
    unaffected_files = set(pipeline.archive.read_symbol(spark, "B").inputFiles())
    assert_unchanged_on_commit_failure(
        lambda: fill_gaps(spark, backfill_topic, BARS, pipeline.archive)
    )
    gaps_df = fill_gaps(spark, backfill_topic, BARS, pipeline.archive)
    assert unaffected_files == set(
        pipeline.archive.read_symbol(spark, "B").inputFiles()
    )
    # The backfill already wrote message 10, ahead of the streaming job.
    publish_and_relay("seq >= 10")

    assert [
        (symbol, day.day, n)
        for symbol, day, n in collect_values(gaps_df, *gaps_df.columns, order="day")
    ] == [
        ("A", 28, 1),
        ("A", 29, 1),
    ]
    assert collect_values(pipeline.archive.read(spark), "seq") == list(range(12))
    assert pipeline.archive.unused_folders(spark)


def test_append_batch_after_single_symbol_backfill_still_archives_other_symbols(
    spark, tmp_path
):
    archive = bar_archive(str(tmp_path))
    bars_df = bars_table(spark, [{"symbol": "B"}, {}, {}, {}])
    archive.replace_days(bars_df.filter("seq IN (1, 2)"))

    for _ in range(2):
        archive.append_batch(bars_df, 0)

    assert collect_values(archive.read(spark), "seq") == [0, 1, 2, 3]


def test_concurrent_commits_succeed_unless_they_conflict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(committed, "FULL_LIST_EVERY", 2)
    txn_table = committed.TransactionalTable(spark, str(tmp_path), COUNT_FIELDS, "key")
    # More partitions than a query could list individually.
    partitions = {f"write=w0/key=k{n}": True for n in range(25_000)}
    txn_table.commit(txn_table.version(), partitions, notes={"first": 1})
    stale_version = txn_table.version()

    for write_id in range(1, 5):
        txn_table.commit(
            stale_version,
            {f"write=w{write_id}/key=k7": False},
            [f"write=w0/key=k{write_id}"],
        )
    with pytest.raises(committed.ConcurrentModificationError):
        txn_table.commit(stale_version, {}, ["write=w0/key=k1"])

    latest_version = txn_table.version()
    assert (
        latest_version.commits,
        len(latest_version.folders),
        latest_version.notes,
    ) == (5, 25_000, {"first": 1})
    assert latest_version.folders_of(["k1", "k7"]) == [
        f"write=w{write_id}/key=k7" for write_id in range(5)
    ]


def test_earlier_rows_prunes_partitions_with_large_partition_filter(spark, tmp_path):
    live_table = live.LiveTable(spark, str(tmp_path), COUNT_FIELDS, "count")
    live_table.append(counts(spark, wanted=11_000, other=-1), 0)

    result_df = live_table.earlier_rows(1, like=spark.range(12_000).toDF("count"))

    assert (
        collect_values(result_df, "key", order="key") == ["wanted"]
        and len(result_df.inputFiles()) == 1
    )


def test_published_json_decodes_to_the_stored_quotes(spark, awkward_capture):
    quotes_by_seq = {
        row["seq"]: row
        for row in collect_rows(enrich(load(spark, awkward_capture, "quote_ticks")))
    }

    messages = collect_rows(storage.quote_json_publish(spark, awkward_capture))

    assert Counter(message["seq"] for message in messages) == Counter(
        list(quotes_by_seq)
    )
    for message in messages:
        row = quotes_by_seq[message["seq"]]
        fields = [
            name
            for name in [*QUOTE, "bid_ask_spread", "order_imbalance"]
            if row[name] is not None
        ]
        assert json.loads(message["payload"]) == {name: row[name] for name in fields}
        assert message["payload_keys"] == ",".join(sorted(fields))


def test_history_rejects_duplicate_origin(spark, tmp_path):
    history = BarHistory(str(tmp_path))
    history.append(bars_table(spark, [{}, {}]), origin="1")

    with pytest.raises(ValueError, match="already holds"):
        history.append(bars_table(spark, [{}]), origin="1")
    assert collect_values(history.read(spark), "origin", "position") == [
        ("1", 0),
        ("1", 1),
    ]


def test_history_append_reads_no_existing_bars_and_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch
):
    history = BarHistory(str(tmp_path), buckets=4)
    new_df = bars_table(spark, [{}, {"symbol": "C"}, {"volume": 0.0}])
    history.append(bars_table(spark, [{}, {"symbol": "B"}, {}]), origin="1")

    with ruined(tmp_path.glob("load=*/*.parquet")):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "create_text", lambda *_: 1 / 0)
            history.append(new_df, origin="2")
        for _ in range(2):
            history.append(new_df, origin="2")
        assert collect_values(history.lengths(spark), "bars", order="symbol") == [
            3,
            1,
            1,
        ]

    positions = sorted(
        collect_values(history.read(spark), "symbol", "position", "origin")
    )
    assert positions == [
        ("A", 0, "1"),
        ("A", 1, "1"),
        ("A", 2, "2"),
        ("B", 0, "1"),
        ("C", 0, "2"),
    ]
    with pytest.raises(ValueError, match="has 4 buckets"):
        BarHistory(str(tmp_path)).append(new_df, origin="3")


def test_history_catalog_table_groups_without_shuffle_and_prunes_buckets(
    spark, tmp_path
):
    history = BarHistory(str(tmp_path), buckets=4)
    for origin in "12":
        history.append(
            bars_table(spark, [{"symbol": symbol} for symbol in "ABCDEFGA"]), origin
        )

    counts_df = (
        history.declare(spark, "bucketed_history")
        .filter("symbol = 'A'")
        .groupBy("symbol")
        .count()
    )

    assert collect_rows(counts_df) == [{"symbol": "A", "count": 4}]
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SelectedBucketsCount: 1 out of 4" in plan


def test_merge_is_idempotent_and_does_not_rewrite_other_partitions(spark, tmp_path):
    candles = CandleTable(str(tmp_path / "candles"))
    candles.create(
        bars_table(
            spark, [{"timestamp": feed_time(minute)} for minute in (-1440, 0, 1)]
        )
    )
    unaffected_files = {
        file for file in candles.read(spark).inputFiles() if "day=2024-02-26" in file
    }
    updates_df = bars_table(
        spark, [{"timestamp": feed_time(minute), "volume": 7.0} for minute in (1, 2)]
    )

    for _ in range(2):
        candles.merge(updates_df)
        assert collect_values(
            candles.read(spark), "action", "volume", order="minute"
        ) == [
            ("kept", 10.0),
            ("kept", 10.0),
            ("replaced", 7.0),
            ("inserted", 7.0),
        ]
    assert unaffected_files and unaffected_files < set(candles.read(spark).inputFiles())


def test_seq_round_trips_through_kafka_headers_and_falls_back_to_offset(spark):
    messages_df = table(
        spark, {"seq": "bigint", "value": "binary"}, [{"seq": 2**60, "value": b"{}"}]
    )
    produced_df = topics.to_kafka(messages_df, "quotes")
    headerless_df = produced_df.withColumn(
        "headers", F.lit(None).cast(produced_df.schema["headers"].dataType)
    )
    consumed_df = produced_df.union(headerless_df).withColumns(
        {"offset": F.lit(5), "timestamp": F.lit(MARKET_OPEN)}
    )

    assert "key" not in produced_df.columns
    assert collect_values(topics.from_kafka(consumed_df), "seq", "value") == [
        (5, b"{}"),
        (2**60, b"{}"),
    ]
    assert topics.open_topic("kafka://a:1,b:2/quotes") == topics.KafkaTopic(
        "a:1,b:2", "quotes"
    )


def test_upsert_table_compacts_and_only_deletes_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "GRACE_BATCHES", 1)

    def open_table():
        return live.UpsertTable(
            spark, str(tmp_path), COUNT_FIELDS, live.latest_by("key"), fan_in=2
        )

    assert open_table().read().isEmpty()
    open_table().upsert(counts(spark, a=0, b=0), 0)
    reopened_table = open_table()
    for batch_id in (1, 2, 2, 3):
        reopened_table.upsert(
            counts(spark, a=batch_id, **{f"new{batch_id}": 1}), batch_id
        )

    assert_same_rows(
        open_table().read(), counts(spark, a=3, b=0, new1=1, new2=1, new3=1)
    )
    assert sorted(
        folder.name.removeprefix("batches=") for folder in tmp_path.iterdir()
    ) == ["0_0", "0_1", "2_2", "3_3"]
    assert reopened_table.unused_folders() == [f"{tmp_path}/batches=0_0"]
    assert reopened_table.read_with_batch(before=2).count() == 3


def test_missing_state_raises_instead_of_reinitializing(spark, tmp_path):
    state = live.SnapshotTable(spark, str(tmp_path), COUNT_FIELDS)

    assert state.before(0).isEmpty()
    with pytest.raises(Exception, match="does not exist"):
        state.before(5)
    with pytest.raises(FileNotFoundError, match="lacks batch 4"):
        live.UpsertTable(
            spark, str(tmp_path), COUNT_FIELDS, live.latest_by("key")
        ).read(before=5)
