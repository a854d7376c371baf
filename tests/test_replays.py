"""Tests for topic seeks, range-based backlog processing and incident replay."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from marketlens.functions.clock import MINUTE
from marketlens.operators import payloads
from marketlens.operators.incidents import find_incidents
from marketlens.schemas import QUOTE, QUOTES
from marketlens.sources.backlog import Stretch
from marketlens.sources.topics import FolderTopic, publish_routed
from marketlens.streaming.job import ONCE
from marketlens.streaming.ordered import follow_in_order
from marketlens.streaming.replays import IncidentTable
from tests.support import MARKET_OPEN, quotes_table, ruined, collect_values


def at(minutes):
    return int(MARKET_OPEN.timestamp()) * 10**6 + minutes * MINUTE


def messages(spark, minutes_by_seq):
    rows = [
        {"seq": seq, "received_at": MARKET_OPEN + timedelta(minutes=mins)}
        for seq, mins in minutes_by_seq.items()
    ]
    return payloads.encode(quotes_table(spark, rows), QUOTE)


@pytest.fixture
def topic(spark, tmp_path):
    """Return a topic with three published batches. The second has a message in the first one's time range."""
    topic = FolderTopic(str(tmp_path / "a topic"))
    for label, batch in {
        "a": {0: 0, 1: 1, 2: 2},
        "b": {10: 10, 11: 1, 12: 12},
        "c": {20: 20, 21: 21, 22: 22},
    }.items():
        topic.publish(messages(spark, batch), label)
    return topic


@pytest.mark.parametrize(
    ("stretches", "shut", "expected"),
    [
        ([Stretch(3, 20)], "ac", [10, 11, 12]),
        ([Stretch(since=at(1), until=at(2))], "c", [1, 11]),
        ([Stretch(until_seq=1), Stretch(since=at(21))], "b", [0, 21, 22]),
        ([Stretch(since=at(13), until=at(20))], "abc", []),
        ([], "abc", []),
    ],
)
def test_seek_reads_only_overlapping_batches(
    spark, tmp_path, topic, stretches, shut, expected
):
    with ruined(tmp_path.glob(f"a topic/[{shut}]/*/*.parquet")):
        backlog = topic.seek(spark, stretches)

        assert [
            seq
            for chunk in backlog.cuts(2)
            for seq in collect_values(backlog.rows(chunk), "seq")
        ] == expected


def test_backlog_chunks_are_exact_with_overlapping_batches_and_external_files(
    spark, tmp_path
):
    seqs = sorted(random.Random(0).sample(range(-(2**61), 2**61), 23))
    topic = FolderTopic(str(tmp_path))
    for batch in (seqs[:1], seqs[1:9:2], seqs[2:9:2], seqs[9:16]):
        topic.publish(messages(spark, dict.fromkeys(batch, 0)))
    messages(spark, dict.fromkeys(seqs[16:], 0)).write.parquet(str(tmp_path / "copied"))
    backlog = topic.backlog(spark, map(str, tmp_path.glob("**/*.parquet")))

    for size in (1, 4, 22, 23, 99):
        expected = [seqs[start : start + size] for start in range(0, len(seqs), size)]
        assert [chunk[:3] for chunk in backlog.cuts(size)] == [
            (len(part), part[0], part[-1]) for part in expected
        ]


def test_catch_up_reads_batches_lazily_without_copying_data(spark, tmp_path, topic):
    processed = []
    checkpoint = tmp_path / "checkpoint"
    options = replace(ONCE, step_messages=2)

    def process(df, step):
        processed.append((step, collect_values(df, "seq")))

    def run():
        follow_in_order(
            spark, topic, lambda df: df, process, str(checkpoint), options
        ).wait()

    with ruined(tmp_path.glob("a topic/c/*/*.parquet")), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        run()
    assert processed == [(0, [0, 1]), (1, [2, 10]), (2, [11, 12])]
    with ruined(tmp_path.glob("a topic/[ab]/*/*.parquet")):
        run()

    assert processed[3:] == [(3, [20, 21]), (4, [22])] and not list(
        checkpoint.glob("**/*.parquet")
    )


def test_publish_routed_is_idempotent_after_partial_publish(spark, tmp_path):
    topics = {
        name: FolderTopic(str(tmp_path / name), name) for name in ("0", "1", "unused")
    }
    routed_df = messages(spark, dict.fromkeys(range(6), 0)).selectExpr(
        "*", "string(seq % 3) AS way"
    )

    publish_routed(routed_df, "way", {"0": topics["0"]}, "send")
    publish_routed(routed_df, "way", topics, "send")

    actual = [
        collect_values(topic.read(spark), "seq", "topic") for topic in topics.values()
    ]
    assert actual == [[(0, "0"), (3, "0")], [(1, "1"), (4, "1")], []]


def test_replay_resumes_regardless_of_batch_size_and_other_ranges(
    spark, tmp_path, topic
):
    table = IncidentTable(spark, str(tmp_path / "table"))
    time_range = Stretch(until=at(11))
    seq_range = Stretch(2, 12)

    with ruined(tmp_path.glob("a topic/c/*/*.parquet")):
        table.replay(topic, QUOTES, [time_range], batch_messages=3)
        topic.publish(messages(spark, {30: 5}))
        table.replay(topic, QUOTES, [seq_range, time_range, seq_range])
        table.replay(topic, QUOTES, [time_range, seq_range], batch_messages=1)

    df = table.table.read_with_batch()
    time_range_rows = collect_values(
        df.filter("from_seq IS NULL"), "position", "seq", "batch_id"
    )
    assert time_range_rows == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 10, 1),
        (4, 11, 1),
        (5, 30, 2),
    ]
    assert collect_values(df.filter("from_seq = 2"), "position", "seq") == [
        (0, 2),
        (1, 10),
        (2, 11),
    ]
    assert (
        df.select("seq", "value")
        .subtract(topic.read(spark).select("seq", "value"))
        .isEmpty()
    )


def test_find_incidents_matches_hand_computed_results(spark):
    def make_rows(minute, incomplete_count):
        received_at = MARKET_OPEN + timedelta(minutes=minute, seconds=59)
        return [
            {
                "received_at": received_at,
                "ask_price": None if n < incomplete_count else 1.0,
            }
            for n in range(10)
        ]

    # Exactly 10% incomplete is within the threshold. The ranges for minutes 0 and 3 are adjacent; minute 7 is separate.
    df = find_incidents(
        quotes_table(
            spark,
            make_rows(0, 2) + make_rows(3, 10) + make_rows(5, 1) + make_rows(7, 3),
        )
    )

    actual = collect_values(
        df,
        "incident_start",
        "incident_end",
        "bad_minutes",
        "dqi",
        order="incident_start",
    )
    assert [(start.minute, end.minute, *rest) for start, end, *rest in actual] == [
        (29, 35, 2, 0.6),
        (36, 39, 1, 0.3),
    ]
