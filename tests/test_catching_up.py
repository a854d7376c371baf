"""Tests for live tables processing a topic backlog in batches, including crash recovery and late data."""

from dataclasses import replace
from datetime import timedelta

import pytest

from marketlens.operators import payloads
from marketlens.schemas import BAR, QUOTE
from marketlens.sources.live import LiveTable
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import aggregates
from marketlens.streaming.bar_quote_join import BarQuoteJoin
from marketlens.streaming.dedup import QuoteDeduplicator
from marketlens.streaming.job import ONCE
from marketlens.streaming.ordered import follow_multiple_sources
from marketlens.streaming.sessions import QuoteSessions
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bars_table,
    feed_time,
    quotes_table,
    ruined,
    collect_values,
)

TWO_MESSAGES_PER_STEP = replace(ONCE, step_messages=2)
QUOTES = [
    {},
    {"symbol": None},
    {"timestamp": feed_time(5)},
    {"symbol": "B"},
    {"ask_price": None},
]
BARS = [
    {"volume": 5.0},
    {"symbol": "C", "volume": 0.0},
    {"volume": 90.0},
    {"symbol": "B"},
    {"close_price": 20.0},
]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("define", "of_quotes"),
    [
        (aggregates.symbol_state, False),
        (aggregates.symbol_vwap, False),
        (aggregates.latest_quotes, True),
    ],
    ids=["symbols", "vwap", "latest"],
)
def test_incremental_aggregation_with_late_data_matches_full_aggregation(
    spark, topic, folder, define, of_quotes
):
    input_df = quotes_table(spark, QUOTES) if of_quotes else bars_table(spark, BARS)
    fields, decode = (
        (QUOTE, payloads.decode_quotes) if of_quotes else (BAR, payloads.decode_bars)
    )

    for predicate in ("seq >= 2", "seq < 2"):
        topic.publish(payloads.encode(input_df.filter(predicate), fields))
        define().follow(spark, topic, decode, folder, TWO_MESSAGES_PER_STEP).wait()

    actual_df = define().read(spark, folder)
    assert_same_rows(actual_df, define().aggregate(input_df).select(actual_df.columns))
    assert collect_values(
        define().versions(spark, folder).filter("symbol = 'B'"),
        "batch_id",
        order="batch_id",
    ) == [0]


def test_window_aggregates_accumulate_across_batches(spark, topic, folder):
    quotes_df = quotes_table(spark, QUOTES)
    sliding_quality = aggregates.sliding_quality()
    topic.publish(payloads.encode(quotes_df, QUOTE))

    sliding_quality.follow(
        spark, topic, payloads.decode_quotes, folder, TWO_MESSAGES_PER_STEP
    ).wait()

    assert_same_rows(
        sliding_quality.read(spark, folder),
        sliding_quality.merge(sliding_quality.partial(quotes_df)),
    )


def test_restart_resumes_from_failed_batch_without_double_counting(
    spark, topic, folder, tmp_path, monkeypatch
):
    quotes_df = quotes_table(spark, QUOTES)
    quality = aggregates.overall_quality()
    original_append = LiveTable.append
    for label, predicate in {"early": "seq < 2", "later": "seq >= 2"}.items():
        topic.publish(payloads.encode(quotes_df.filter(predicate), QUOTE), label)

    def crash_after_writing(table, changes, batch_id):
        original_append(table, changes, batch_id)
        if batch_id == 1:
            raise RuntimeError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed on purpose"
    ):
        patch.setattr(LiveTable, "append", crash_after_writing)
        quality.follow(
            spark, topic, payloads.decode_quotes, folder, TWO_MESSAGES_PER_STEP
        ).wait()
    assert quality.read(spark, folder).first() == (4, 0, 0.0)
    with ruined(tmp_path.glob("topic/early/*/*.parquet")):
        quality.follow(
            spark, topic, payloads.decode_quotes, folder, TWO_MESSAGES_PER_STEP
        ).wait()

    assert quality.read(spark, folder).first() == (5, 1, 0.2)
    with pytest.raises(ValueError, match="counts steps"):
        quality.start(payloads.decode_quotes(topic.read_stream(spark)), folder, ONCE)


def test_later_batch_merges_two_sessions(spark, topic, folder):
    overrides = [
        {"received_at": MARKET_OPEN + timedelta(seconds=seconds)}
        for seconds in (0, 100, 50, 300)
    ]
    topic.publish(
        payloads.encode(quotes_table(spark, [*overrides, {"symbol": None}]), QUOTE)
    )
    sessions = QuoteSessions(spark, folder)

    sessions.start(topic, TWO_MESSAGES_PER_STEP).wait()

    assert collect_values(sessions.table.read(), "total_quotes", order="first_at") == [
        3,
        1,
    ]
    assert sessions.table.next_batch() == 3


def test_removes_duplicates_at_batch_time_range_bounds_in_each_hour(
    spark, topic, folder
):
    minutes = [0, 10, 20, 100, 3_000, 0, 20, 100, 3_000, 15]
    topic.publish(
        payloads.encode(
            quotes_table(
                spark, [{"timestamp": feed_time(minute)} for minute in minutes]
            ),
            QUOTE,
        )
    )
    dedup = QuoteDeduplicator(spark, folder)

    dedup.start(topic, replace(ONCE, step_messages=5)).wait()

    assert collect_values(dedup.read(), "seq") == [0, 1, 2, 3, 4, 9]


def test_multi_topic_batch_ids_are_stable_across_crashes_and_idle_topics(
    spark, tmp_path
):
    topics = {name: FolderTopic(str(tmp_path / name)) for name in "ab"}
    quotes_df = quotes_table(spark, QUOTES)
    attempts, failing_batch_ids = [], {1, 3, 5}

    def process_batch(name, messages, batch_id):
        attempts.append((batch_id, name, collect_values(messages, "seq")))
        if batch_id in failing_batch_ids:
            failing_batch_ids.remove(batch_id)
            raise RuntimeError("crashed on purpose")

    def publish_and_run(**predicates):
        for name, predicate in predicates.items():
            topics[name].publish(payloads.encode(quotes_df.filter(predicate), QUOTE))
        follow_multiple_sources(
            spark,
            topics,
            process_batch,
            str(tmp_path / "checkpoint"),
            TWO_MESSAGES_PER_STEP,
        ).wait()

    for predicates in ({"a": "seq < 3", "b": "seq > 1"}, {"b": "seq = 0"}):
        with pytest.raises(Exception, match="crashed on purpose"):
            publish_and_run(**predicates)
    publish_and_run()
    with pytest.raises(Exception, match="crashed on purpose"):
        publish_and_run(a="seq >= 3")
    publish_and_run()

    assert [batch_id for batch_id, *_ in attempts] == [0, 1, 1, 2, 3, 3, 4, 5, 5]
    expected = [
        ("a", [0, 1]),
        ("a", [2]),
        ("b", [2, 3]),
        ("b", [4]),
        ("b", [0]),
        ("a", [3, 4]),
    ]
    assert all((name, seqs) == expected[batch_id] for batch_id, name, seqs in attempts)


def test_join_writes_backlog_bars_once_and_late_quote_rewrites_only_matching_bar(
    spark, tmp_path, folder
):
    bar_topic, quote_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("bars", "quotes")
    )
    bars_df = bars_table(
        spark, [{"timestamp": feed_time(minute)} for minute in (0, 29.5, 90)]
    )
    quotes_df = quotes_table(
        spark, [{"timestamp": feed_time(minute)} for minute in (0, 0.5, 30.2, 90.9)]
    )
    join = BarQuoteJoin(spark, folder)
    bar_topic.publish(payloads.encode(bars_df, BAR))
    quote_topic.publish(payloads.encode(quotes_df.filter("seq < 3"), QUOTE))

    join.follow(bar_topic, quote_topic, TWO_MESSAGES_PER_STEP).wait()
    with ruined(
        [*tmp_path.glob("bars/*/*/*.parquet"), *tmp_path.glob("quotes/*/*/*.parquet")]
    ):
        quote_topic.publish(payloads.encode(quotes_df.filter("seq = 3"), QUOTE))
        join.follow(bar_topic, quote_topic, TWO_MESSAGES_PER_STEP).wait()

    written_rows = collect_values(
        join.table.read_with_batch(), "batch_id", "seq", "quotes"
    )
    assert sorted(written_rows) == [(2, 0, 2), (2, 1, 1), (3, 2, 0), (4, 2, 1)]
    assert collect_values(join.table.read(), "quotes", "mean_spread") == [
        (2, 0.01),
        (1, 0.01),
        (1, 0.01),
    ]
