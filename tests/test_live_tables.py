"""Test live tables across batches, restarts and Spark sessions, including the job state stored in them."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import payloads
from marketlens.schemas import BAR, QUOTE
from marketlens.sources import live
from marketlens.sources.live import GRACE_BATCHES, LiveTable, UpsertTable, latest_by
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import aggregates
from marketlens.streaming.best_quotes import BestBidOffer
from marketlens.streaming.job import ONCE
from marketlens.streaming.sessions import QuoteSessions
from marketlens.streaming.trends import PriceChanges
from tests.support import MARKET_OPEN, bars_table, quotes_table, collect_values

SEQ_FIELDS = {"seq": "bigint"}


def numbers(spark, start, count=1):
    return spark.range(start, start + count, numPartitions=1).toDF("seq")


def test_compaction_bounds_folder_count_without_losing_or_duplicating_rows(
    spark, tmp_path
):
    table = LiveTable(spark, str(tmp_path), SEQ_FIELDS)
    max_folders = 0

    for batch_id in range(200):
        table.append(numbers(spark, batch_id), batch_id)
        max_folders = max(max_folders, len(list(tmp_path.iterdir())))

    assert (
        max_folders <= 4 * table.fan_in + GRACE_BATCHES
        and len(table.read().inputFiles()) == 3 + 8
    )
    LiveTable(spark, str(tmp_path), SEQ_FIELDS, name="many_batches")
    assert collect_values(spark.table("many_batches"), "seq") == list(range(200))


def test_other_session_reads_each_batch_once_across_compactions_retries_and_restarts(
    spark, tmp_path
):
    reader = spark.newSession()

    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table = LiveTable(
            spark,
            str(tmp_path),
            SEQ_FIELDS | {"half": "bigint"},
            "half",
            "by_name",
            fan_in=2,
        )
        assert reader.table("by_name").count() == 2 * table.next_batch()
        table.append(
            numbers(spark, 2 * batch_id, 2).withColumn(
                "half", F.expr("nullif(seq % 2, 0)")
            ),
            batch_id,
        )

    assert collect_values(reader.table("by_name"), "seq", "half") == [
        (n, n % 2 or None) for n in range(10)
    ]
    assert collect_values(table.read(before=4), "seq") == list(range(8))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(table.read(), 0)
    with pytest.raises(ValueError, match="is taken"):
        LiveTable(spark, str(tmp_path / "other"), SEQ_FIELDS, name="by_name")


def test_committed_batch_supersedes_provisional_rows(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), SEQ_FIELDS)

    table.append(numbers(spark, 7), 0, provisional=True)
    assert (collect_values(table.read(), "seq"), table.next_batch()) == ([7], 0)
    table.append(numbers(spark, 8), 0)
    table.append(numbers(spark, 7), 0, provisional=True)
    assert (collect_values(table.read(), "seq"), table.next_batch()) == ([8], 1)


def test_compaction_skips_large_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "MOST_MERGED_BYTES", 10_000)
    table = LiveTable(spark, str(tmp_path), SEQ_FIELDS, fan_in=2)

    for batch_id, count in enumerate([9_000, 1, 1, 1, 1]):
        table.append(numbers(spark, 0, count), batch_id)

    assert {path.split("/")[-2][-3:] for path in table.read().inputFiles()} == {
        "0_0",
        "1_1",
        "2_3",
        "4_4",
    }


def test_upsert_table_returns_latest_rows_when_queried_by_name(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        SEQ_FIELDS | {"mark": "int"},
        latest_by("seq"),
        name="current_marks",
    )

    for batch_id in range(2):
        table.upsert(
            numbers(spark, batch_id, 2).withColumn("mark", F.lit(batch_id)), batch_id
        )

    assert collect_values(spark.table("current_marks"), "mark") == [0, 1, 1]


def test_other_session_reads_latest_upserts_across_compactions_retries_and_restarts(
    spark, tmp_path
):
    reader, expected = spark.newSession(), {}

    for batch_id, mark in [(0, 5), (1, None), (2, 7), (2, 7), (3, None)]:
        table = UpsertTable(
            spark,
            str(tmp_path),
            SEQ_FIELDS | {"mark": "int"},
            latest_by("seq"),
            "shared_marks",
            fan_in=2,
        )
        table.upsert(
            numbers(spark, batch_id, 2).withColumn("mark", F.lit(mark).cast("int")),
            batch_id,
        )

        expected |= {batch_id: mark, batch_id + 1: mark}
        assert collect_values(reader.table("shared_marks"), "seq", "mark") == list(
            expected.items()
        )
    assert collect_values(table.read(), "seq", "mark") == list(expected.items())


def test_other_session_reads_dqi_and_merged_quote_sessions_by_name(spark, tmp_path):
    reader = spark.newSession()
    topic = FolderTopic(str(tmp_path / "quotes"))
    snapshots = []
    quotes_df = quotes_table(
        spark,
        [
            {"received_at": MARKET_OPEN + timedelta(seconds=s)}
            for s in (0, 100, 50, 300)
        ],
    )

    for condition in ("seq < 0", "seq < 2", "seq >= 2"):
        topic.publish(payloads.encode(quotes_df.filter(condition), QUOTE))
        QuoteSessions(spark, f"{tmp_path}/1", name="activity").start(topic, ONCE).wait()
        aggregates.overall_quality().follow(
            spark, topic, payloads.decode_quotes, f"{tmp_path}/2", ONCE, "dqi"
        ).wait()
        session_sizes = collect_values(
            reader.table("activity"), "total_quotes", order="first_at"
        )
        snapshots.append((session_sizes, reader.table("dqi").collect()))

    assert snapshots == [([], []), ([1, 1], [(2, 0, 0.0)]), ([3, 1], [(4, 0, 0.0)])]


def test_price_changes_writes_state_only_for_symbols_in_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "bars"))
    job = PriceChanges(spark, str(tmp_path))
    bars_df = bars_table(
        spark, [{}, {"symbol": "B"}, {"symbol": "B"}, {"close_price": 15.0}]
    )

    for condition in ("seq < 2", "seq = 2", "seq = 3"):
        topic.publish(payloads.encode(bars_df.filter(condition), BAR))
        job.start(topic, ONCE).wait()

    state_df = spark.read.parquet(str(tmp_path / "checkpoint/trends"))
    assert sorted(collect_values(state_df, "batch_id", "symbol", order="symbol")) == [
        (0, "A"),
        (0, "B"),
        (1, "B"),
        (2, "A"),
    ]
    assert collect_values(job.table.read(), "percentage_change") == [
        None,
        None,
        0.0,
        50.0,
    ]


def test_best_bids_match_expected_values_and_offer_state_is_written_incrementally(
    spark, tmp_path
):
    def make_bid(exchange_code, price, size, offset_seconds, symbol="A"):
        bid_fields = {
            "bid_exchange_code": exchange_code,
            "bid_price": price,
            "bid_size": size,
        }
        return bid_fields | {
            "symbol": symbol,
            "received_at": MARKET_OPEN + timedelta(seconds=offset_seconds),
        }

    max_int32 = 2**31 - 1
    cases = [
        (make_bid("X", 10.0, max_int32, 0), (10.0, max_int32)),
        (make_bid("", 10.0, max_int32, 1), (10.0, 2 * max_int32)),
        (make_bid("X", 50.0, 1, 1, symbol="B"), (50.0, 1)),
        (make_bid("Y", 9.0, 5, 10), (10.0, 2 * max_int32)),
        # The first two offers have expired here, but become valid again when received_at moves backwards.
        (make_bid("Y", None, 1, 11.5), (9.0, 5)),
        (make_bid("", 10.0, 0, 3), (10.0, max_int32)),
        (make_bid(None, 99.0, 1, 60), (None, None)),
    ]
    quotes_df = quotes_table(spark, [quote for quote, _ in cases] + [{"symbol": None}])
    topic = FolderTopic(str(tmp_path / "quotes"))
    job = BestBidOffer(spark, str(tmp_path), block_quotes=2)

    for condition in ("seq < 4", "seq >= 4"):
        topic.publish(payloads.encode(quotes_df.filter(condition), QUOTE))
        job.start(topic, ONCE).wait()

    assert collect_values(job.table.read(), "best_bid", "best_bid_size") == [
        expected for _, expected in cases
    ]
    assert (
        job.table.read()
        .dropna(how="all", subset=["best_ask", "bid_ask_spread", "order_imbalance"])
        .isEmpty()
    )
    assert collect_values(
        job.offers.read_with_batch().filter("batch_id = 1"), "seq"
    ) == [5]
