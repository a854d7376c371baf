"""Test job metrics, exactly-once alert dispatch, and watchlist updates while a job is running."""

import json

import pytest

from marketlens.operators.payloads import decode_quotes
from marketlens.operators.progress import (
    DURATION_KEYS,
    OFFSETS,
    THROUGHPUT,
    TOTAL_DURATION_KEY,
)
from marketlens.plans import operations, operations_sql
from marketlens.schemas import FRAME, QUOTES, WATCHLIST_CHANGE
from marketlens.sources.captures import FrameSource, replay
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import aggregates, ingest
from marketlens.streaming.alerts import AlertDispatcher
from marketlens.streaming.ingest import start_ingest
from marketlens.streaming.job import ONCE
from marketlens.streaming.metrics import JobMetrics, ProgressRecorder
from marketlens.streaming.subscriptions import LiveSubscriptions
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    collect_rows,
    run_sql,
    table,
    collect_values,
)


def test_quote_job_records_metrics_per_batch_and_sink(
    spark, awkward_capture, monkeypatch, tmp_path
):
    monkeypatch.setattr(operations, "new_run_folder", lambda *_: str(tmp_path))

    batch_metrics = collect_rows(
        operations.quote_job_self_monitor(spark, awkward_capture)
    )

    assert all(row.pop("duration_triggerExecution") > 0 for row in batch_metrics)
    assert_same_rows(
        batch_metrics, run_sql(operations_sql.MEASURED_BATCHES, awkward_capture)
    )
    metrics = JobMetrics(spark, str(tmp_path))
    latest_seq = max(row["last_seq"] for row in batch_metrics)
    for row in collect_rows(
        metrics.batches().join(
            metrics.sources().drop(*THROUGHPUT), ["sink", "batch_no"]
        )
    ):
        durations = [
            row[f"duration_{phase}"] or 0
            for phase in DURATION_KEYS
            if phase != TOTAL_DURATION_KEY
        ]
        assert sum(durations) == pytest.approx(
            row[f"duration_{TOTAL_DURATION_KEY}"], abs=len(durations)
        )
        assert [row[name] for name in OFFSETS] == [
            row["first_seq"],
            row["last_seq"],
            latest_seq,
        ]
        assert (
            row["maxOffsetsBehindLatest"] == row["messages_behind"]
            and row["processedRowsPerSecond"] > 0
        )


def test_progress_recorder_captures_metrics_without_log_files(
    spark, awkward, awkward_capture, tmp_path
):
    quotes_df = decode_quotes(replay(spark, awkward_capture, "quote_topic"))

    with ProgressRecorder(spark, str(tmp_path / "progress")) as recorder:
        for _ in range(2):
            aggregates.overall_quality().start(
                quotes_df, str(tmp_path / "dqi"), ONCE
            ).wait()

    input_count = len(awkward["quote_topic"])
    assert collect_values(
        recorder.batches(), "batch_no", "numInputRows", order="batch_no"
    ) == [(0, input_count)]
    (source,) = collect_rows(recorder.sources(QUOTES.raw_topic))
    assert (
        source["numInputRows"] == input_count
        and "quote_topic" in source["description"]
        and "dqi" in source["query"]
    )


def test_digests_are_dispatched_when_per_file_event_time_closes_window(spark, tmp_path):
    dispatcher = AlertDispatcher(spark, str(tmp_path / "out"))
    log_source = GrowingLogs(str(tmp_path))

    def make_entry(second, level):
        """Return a synthetic log entry."""
        return f"2024-02-27 14:30:{second:06.3f} {level} Job:1 - x".replace(".", ",")

    def append_log(name, *lines):
        with (tmp_path / name).open("a") as log:
            log.writelines(f"{line}\n" for line in lines)

    def summarize(df):
        return sorted(collect_values(df, "file", "first_line", "records", order="file"))

    append_log(
        "a.log",
        make_entry(0.1, "ERROR"),
        make_entry(1.999, "INFO"),
        make_entry(0.9, "ERROR"),
        "\tat a.b",
    )
    append_log(
        "b.log",
        make_entry(50, "WARN"),
        make_entry(52, "INFO"),
        "2024 ERROR undated",
        make_entry(52, "INFO"),
    )
    dispatcher.start(log_source, ONCE).wait()
    assert (summarize(dispatcher.digests.read()), summarize(dispatcher.waiting())) == (
        [("b.log", 1, 1)],
        [("a.log", 1, 1)],
    )

    append_log(
        "a.log",
        make_entry(2, "WARN"),
        make_entry(0.5, "ERROR"),
        make_entry(2.5, "WARN"),
    )
    dispatcher.start(log_source, ONCE).wait()
    (text,) = collect_values(
        dispatcher.digests.read().filter("file = 'a.log'"), "text", order="file"
    )
    assert text == "\n".join(
        [make_entry(0.1, "ERROR"), make_entry(0.9, "ERROR"), "\tat a.b"]
    )
    assert summarize(dispatcher.waiting()) == [("a.log", 5, 1)]

    for _ in range(2):
        dispatcher.finish()
    assert summarize(dispatcher.digests.read()) == [
        ("a.log", 1, 2),
        ("a.log", 5, 2),
        ("b.log", 1, 1),
    ]
    assert (
        summarize(dispatcher.late.read()) == [("a.log", 6, 1), ("b.log", 3, 1)]
        and dispatcher.waiting().isEmpty()
    )
    with pytest.raises(ValueError, match="declared ended"):
        dispatcher.start(log_source, ONCE)


def test_watchlist_changes_apply_from_their_seq_and_retries_are_deterministic(
    spark, tmp_path, monkeypatch
):
    source = FrameSource(str(tmp_path / "frames"))
    topic = FolderTopic(str(tmp_path / "bars"))
    subscriptions = LiveSubscriptions(
        spark, str(tmp_path / "requests"), str(tmp_path / "lists")
    )

    def submit_changes(*changes):
        rows = [
            dict(zip(("list_id", "from_seq", "bar_symbols", "quote_symbols"), change))
            for change in changes
        ]
        subscriptions.submit(table(spark, WATCHLIST_CHANGE, rows))

    def write_frames(first_seq, symbols):
        bars = (
            json.dumps([dict.fromkeys("ohlcvt") | {"T": "b", "S": symbol}])
            for symbol in symbols
        )
        frames = [
            {"seq": seq, "value": bar, "received_at": MARKET_OPEN}
            for seq, bar in enumerate(bars, first_seq)
        ]
        table(spark, FRAME, frames).write.mode("append").parquet(source.path)

    def run_ingest():
        start_ingest(
            spark,
            source,
            None,
            topic,
            str(tmp_path / "checkpoint"),
            ONCE,
            subscriptions,
        ).wait()

    # Large enough that consecutive seq values would be indistinguishable as doubles.
    base = 2**60
    submit_changes(
        (1, base + 1, ["A", "A", None]),
        (1, base + 3, None),
        (2, base + 2, ["A"], ["B"]),
        (2, base + 2, ["A"]),
    )
    write_frames(base, ["A", "A", "A", "A", "B", None])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(ingest, "publish_routed", lambda *_: 1 / 0)
        run_ingest()
    submit_changes((3, base, ["B"]), (2, base + 7, []))
    write_frames(base + 6, ["A", "A", "B"])
    run_ingest()

    assert collect_values(subscriptions.decisions(), "lists") == [
        0,
        1,
        2,
        1,
        0,
        0,
        1,
        0,
        1,
    ]
    assert [seq - base for seq in collect_values(topic.read(spark), "seq")] == [
        1,
        2,
        3,
        6,
        8,
    ]
    assert [
        json.loads(value)["symbol"]
        for value in collect_values(subscriptions.held_back(), "value")
    ] == ["A", "B", None, "A"]
