"""The streaming jobs, fed the awkward capture in several deliveries.

A delivery is several files that overlap in ``seq``. Each job is started anew for every delivery, and
its second batch is redone as after a crash. What its outputs hold in the end must be what the SQL
statement gives for the whole capture.
"""

import json
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlens.operators import payloads
from marketlens.operators.log_records import split_records
from marketlens.operators.quotes import get_complete_quotes
from marketlens.plans import feed_sql, jobs_sql, live_sql, logs_sql, operations_sql
from marketlens.schemas import BAR, BARS, ENRICHED_QUOTE, QUOTES
from marketlens.sources.archive import trend_archive
from marketlens.sources.captures import TABLE_SCHEMAS, FrameSource, load
from marketlens.sources.committed import partition_value
from marketlens.sources.files import stream_files
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.sources.log_folder import LogFolder
from marketlens.sources.topics import LATEST, FolderTopic
from marketlens.streaming import aggregates
from marketlens.streaming.alerts import AlertDispatcher
from marketlens.streaming.bar_quote_join import BarQuoteJoin
from marketlens.streaming.best_quotes import BestBidOffer
from marketlens.streaming.boards import BarBoard, QuoteBoard
from marketlens.streaming.dedup import QuoteDeduplicator
from marketlens.streaming.ingest import start_ingest
from marketlens.streaming.job import FOLLOW, ONCE, start_table_sink, start_writers
from marketlens.streaming.logs import LogMonitor, RecordAssembler
from marketlens.streaming.metrics import JobMetrics
from marketlens.streaming.ordered import OutOfOrder, start_in_order
from marketlens.streaming.paths import MarketPath
from marketlens.streaming.relays import start_quote_relay
from marketlens.streaming.sessions import QuoteSessions
from marketlens.streaming.trends import PriceChanges, start_bar_analytics
from tests.awkward import write_table
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    quotes_table,
    collect_rows,
    run_sql,
    collect_values,
)

INPUT_BATCH_COUNT = 3


class StreamingHarness:
    """Input folders that the capture arrives in, and an output folder."""

    def __init__(self, spark, tables: dict, capture: str, folder: Path):
        self.spark = spark
        self.tables = tables
        self.capture = capture
        self.folder = folder
        self.out = str(folder / "out")

    def path(self, name: str) -> str:
        (self.folder / name).mkdir(exist_ok=True)
        return str(self.folder / name)

    def stream(self, name: str):
        return stream_files(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def topic(self, kind) -> FolderTopic:
        return FolderTopic(self.path(f"{kind.name}_topic"))

    def deliver(self, name: str, number: int, shuffled: bool = False) -> None:
        rows = self.tables[name]
        if shuffled:
            rows = random.Random(1).sample(rows, len(rows))
        start, end = (
            len(rows) * at // INPUT_BATCH_COUNT for at in (number, number + 1)
        )
        for part in (1, 0):
            write_table(
                rows[start:end][part::2],
                name,
                f"{self.path(name)}/{number}-{part}.parquet",
            )

    def run(self, start, *names: str, shuffled: bool = False) -> None:
        for number in range(INPUT_BATCH_COUNT):
            for name in names:
                self.deliver(name, number, shuffled)
            start().wait()
            if number == 1:
                self.forget_last_commits()

    def forget_last_commits(self) -> None:
        """Leave the checkpoints as a crash just after writing batch 1 would."""
        commits = [
            file
            for file in self.folder.glob("**/commits/*")
            if "1" in file.name.split(".")
        ]
        assert commits
        for file in [*commits, *self.folder.glob("**/steps/1/*done-*")]:
            file.unlink()

    def expect(self, result, statement: str, columns: list[str] | None = None) -> None:
        picked = ", ".join(columns or ["*"])
        expected = run_sql(f"SELECT {picked} FROM ({statement})", self.capture)
        assert_same_rows(result.select(*expected[0]), expected)


@pytest.fixture
def rig(spark, awkward, awkward_capture, tmp_path):
    return StreamingHarness(spark, awkward, awkward_capture, tmp_path)


@pytest.mark.parametrize(
    ("define", "name", "prepare", "statement"),
    [
        (
            aggregates.overall_quality,
            "quote_topic",
            payloads.decode_quotes,
            live_sql.STREAM_DQI,
        ),
        (
            aggregates.symbol_state,
            "bar_topic",
            payloads.decode_bars,
            live_sql.STREAM_SYMBOL_STATE,
        ),
        (
            aggregates.symbol_vwap,
            "bar_topic",
            payloads.decode_bars,
            live_sql.STREAM_VWAP,
        ),
        (aggregates.latest_quotes, "quote_ticks", None, live_sql.STREAM_LATEST_QUOTE),
        (aggregates.sliding_quality, "quote_ticks", None, live_sql.STREAM_SLIDING_DQI),
        (
            aggregates.alert_digest,
            "log_files",
            split_records,
            live_sql.STREAM_ALERT_DIGEST,
        ),
    ],
    ids=["dqi", "symbols", "vwap", "latest", "sliding", "digest"],
)
def test_live_aggregates_take_rows_in_any_order(rig, define, name, prepare, statement):
    rows = prepare(rig.stream(name)) if prepare else rig.stream(name)

    rig.run(lambda: define().start(rows, rig.out, ONCE), name, shuffled=True)

    rig.expect(define().read(rig.spark, rig.out), statement)


def test_windows_keep_no_state_read_no_history_and_take_rows_days_late(rig):
    aggregate = aggregates.sliding_quality()
    folder = rig.path("quote_ticks")
    later = MARKET_OPEN + timedelta(days=9)

    def deliver(*changes):
        quotes_table(rig.spark, list(changes)).write.mode("append").parquet(folder)
        (job := aggregate.start(rig.stream("quote_ticks"), rig.out, ONCE)).wait()
        assert not job.queries[0].lastProgress["stateOperators"]

    deliver({}, {"received_at": later})
    # With all earlier files ruined on purpose, only a batch that reads none of them can succeed.
    history = {
        file: file.read_bytes() for file in Path(rig.out).glob("table/**/*.parquet")
    }
    for file in history:
        file.write_bytes(b"ruined")
    deliver({"ask_price": None})
    for file, content in history.items():
        file.write_bytes(content)

    windows = aggregate.read(rig.spark, rig.out)
    assert (
        collect_values(windows, "total_quotes", "dqi", order="window_start")
        == [(2, 0.5)] * 5 + [(1, 0.0)] * 5
    )
    assert aggregate.read(rig.spark, rig.out, since=later).count() == 1


def test_the_dqi_has_its_row_before_any_message(rig):
    board = QuoteBoard(rig.spark, f"{rig.out}/board")
    quotes = payloads.decode_quotes(rig.stream("quote_topic"))

    aggregates.overall_quality().start(quotes, rig.out, ONCE).wait()

    nothing = [{"total_quotes": 0, "missing_quotes": 0, "dqi": None}]
    assert (
        collect_rows(aggregates.overall_quality().read(rig.spark, rig.out))
        == collect_rows(board.current_dqi())
        == nothing
    )


def test_late_rows_join_sessions(rig):
    sessions = QuoteSessions(rig.spark, rig.out)

    rig.run(
        lambda: sessions.start(rig.stream("quote_ticks"), ONCE),
        "quote_ticks",
        shuffled=True,
    )

    rig.expect(sessions.table.read(), live_sql.STREAM_QUOTE_SESSIONS)


def test_bars_and_quotes_meet_whichever_comes_first(rig):
    join = BarQuoteJoin(rig.spark, rig.out)
    names = ("minute_bars", "quote_ticks")

    rig.run(lambda: join.start(*map(rig.stream, names), ONCE), *names, shuffled=True)

    rig.expect(join.table.read(), live_sql.STREAM_BAR_QUOTE_JOIN)


def test_copies_are_dropped_across_batches(rig):
    dedup = QuoteDeduplicator(rig.spark, rig.out)

    rig.run(lambda: dedup.start(rig.stream("quote_ticks"), ONCE), "quote_ticks")

    rig.expect(dedup.read(), live_sql.STREAM_QUOTE_DEDUP)


def test_merging_keeps_few_folders_an_hour_and_still_knows_every_quote(rig):
    dedup = QuoteDeduplicator(rig.spark, rig.out, fan_in=2)
    two_steps_a_delivery = replace(
        ONCE,
        step_messages=len(rig.tables["quote_ticks"]) // (2 * INPUT_BATCH_COUNT) + 1,
    )

    rig.run(
        lambda: dedup.start(rig.stream("quote_ticks"), two_steps_a_delivery),
        "quote_ticks",
    )

    rig.expect(dedup.read(), live_sql.STREAM_QUOTE_DEDUP)
    tiers = [
        (partition_value(folder), mark)
        for folder, mark in dedup.table.version().folders.items()
    ]
    assert len(tiers) == len(set(tiers)) and max(mark for _, mark in tiers) == 2
    assert dedup.table.unused_folders()


def test_passed_quotes_without_their_checkpoint_are_refused(rig):
    dedup = QuoteDeduplicator(rig.spark, rig.out)
    dedup.table.commit(dedup.table.version(), {})

    with pytest.raises(ValueError, match="knows nothing of"):
        dedup.start(rig.stream("quote_ticks"), ONCE)


def test_records_come_out_whole_even_after_an_early_flush(rig):
    assembler = RecordAssembler(rig.spark, rig.out)

    for number in range(INPUT_BATCH_COUNT):
        rig.deliver("log_lines", number)
        assembler.start(rig.stream("log_lines"), ONCE).wait()
        assembler.flush()

    rig.expect(assembler.records.read(), live_sql.STREAM_LOG_RECORDS)


@pytest.mark.parametrize(("batch_limit", "steps"), [(None, 1), (1, 1), (2, 3)])
def test_price_changes_do_not_depend_on_how_the_relays_topic_is_cut(
    rig, batch_limit, steps
):
    path = MarketPath(rig.spark, BARS, rig.out, raw=rig.topic(BARS))
    changes = PriceChanges(rig.spark, f"{rig.out}/c")
    for number in range(INPUT_BATCH_COUNT):
        rig.deliver("bar_topic", number)
    path.start_relay(replace(ONCE, batch_limit=batch_limit)).wait()
    sent = len(rig.tables["bar_topic"])

    changes.start(
        path.processed,
        replace(ONCE, batch_limit=batch_limit, step_messages=-(-sent // steps)),
    ).wait()

    assert changes.table.next_batch() == steps
    rig.expect(changes.table.read(), live_sql.STREAM_PERCENTAGE_CHANGE)


def test_steps_resume_after_a_crash_and_a_message_behind_them_is_an_error(rig):
    topic, taken, crashes = rig.topic(BARS), [], [1]

    def process(rows, step):
        if step in crashes:
            raise RuntimeError(f"crash in step {crashes.pop()}")
        taken.append((step, collect_values(rows, "seq")))

    def send_and_run(*numbers, **choices):
        topic.publish(
            payloads.encode(
                quotes_table(rig.spark, [{"seq": seq} for seq in numbers]), ["symbol"]
            )
        )
        start_in_order(
            topic.read_stream(rig.spark), process, rig.out, replace(ONCE, **choices)
        ).wait()

    with pytest.raises(StreamingQueryException, match="crash in step 1"):
        send_and_run(9, -(2**60), 5, 2**60, 7, step_messages=2)
    with pytest.raises(StreamingQueryException, match=OutOfOrder.__name__):
        send_and_run(6, 2**61, step_messages=9)
    send_and_run(drop_replayed=True)

    assert taken == [(0, [-(2**60), 5]), (1, [7, 9]), (2, [2**60]), (3, [2**61])]


def test_bar_analytics_archives_and_publishes_once(rig):
    archive = trend_archive(f"{rig.out}/archive")
    processed = FolderTopic(f"{rig.out}/processed")
    arguments = (
        rig.spark,
        rig.topic(BARS),
        archive,
        processed,
        f"{rig.out}/checkpoint",
        ONCE,
    )

    rig.run(lambda: start_bar_analytics(*arguments), "bar_topic")

    rig.expect(archive.read(rig.spark), jobs_sql.BAR_ANALYTICS_JOB)
    published = payloads.decode(processed.read(rig.spark), archive.fields)
    rig.expect(published, jobs_sql.BAR_ANALYTICS_JOB)


def test_offers_last_over_blocks_steps_and_restarts(rig):
    market = BestBidOffer(rig.spark, rig.out, block_quotes=7)

    rig.run(lambda: market.start(rig.stream("quote_ticks"), ONCE), "quote_ticks")

    rig.expect(market.table.read(), live_sql.BEST_BID_OFFER_JOB)


def test_each_alert_is_dispatched_once_wherever_the_lines_are_cut(rig):
    def dispatcher():
        return AlertDispatcher(
            rig.spark, rig.out, digests_name="cut_digests", late_name="cut_late"
        )

    rig.run(lambda: dispatcher().start(rig.stream("log_lines"), ONCE), "log_lines")
    dispatcher().finish()

    sink = f"SELECT * EXCLUDE (sink) FROM ({operations_sql.ALERT_DISPATCH_JOB}) WHERE sink ="
    rig.expect(rig.spark.table("cut_digests"), f"{sink} 'digest'")
    rig.expect(rig.spark.table("cut_late"), f"{sink} 'late'")


def test_a_catalog_table_shows_each_batch_once_after_restarts(rig):
    points = get_complete_quotes(payloads.decode_quotes(rig.stream("quote_topic")))

    def start_as_in_a_new_session():
        rig.spark.sql("DROP TABLE IF EXISTS points")
        return start_table_sink(points, "points", rig.out, ONCE)

    rig.run(start_as_in_a_new_session, "quote_topic")

    rig.expect(rig.spark.table("points"), live_sql.STREAM_CHART_POINTS)


def test_quote_board_counts_on_across_batches(rig):
    board = QuoteBoard(rig.spark, rig.out)

    rig.run(lambda: board.start(rig.topic(QUOTES), ONCE), "quote_topic")

    statement = jobs_sql.QUOTE_BOARD_JOB
    counters = ["total_quotes", "missing_quotes", "dqi"]
    rig.expect(board.messages(), statement, ["seq", "status", "position", *counters])
    rig.expect(
        board.current_dqi(),
        f"{statement} WHERE dqi IS NOT NULL ORDER BY seq DESC LIMIT 1",
        counters,
    )
    having = f"SELECT * FROM ({statement}) WHERE status"
    rig.expect(
        board.series("spread"),
        f"{having} = 'complete'",
        ["seq", "timestamp", "bid_ask_spread"],
    )
    rig.expect(board.warnings(), f"{having} = 'incomplete'", ["seq", "dqi"])
    with_bytes = (
        f"SELECT * FROM ({statement}) JOIN quote_topic USING (seq) WHERE dqi IS NULL"
    )
    rig.expect(board.errors(), with_bytes, ["seq", "status", "value"])


def test_bar_board_continues_each_symbols_history(rig):
    board = BarBoard(rig.spark, rig.out)

    rig.run(lambda: board.start(rig.topic(BARS), ONCE), "bar_topic")

    statement = jobs_sql.BAR_BOARD_JOB
    having = f"SELECT * FROM ({statement}) WHERE"
    rig.expect(board.messages(), statement)
    rig.expect(board.rejected(), f"{having} status = 'rejected'", ["seq", *BAR])
    rig.expect(
        board.series("close_volume"),
        f"{having} status = 'valid'",
        ["seq", "close_price", "volume"],
    )
    first_seen = [
        row["symbol"]
        for row in run_sql(f"{having} new_symbol ORDER BY seq", rig.capture)
    ]
    assert collect_values(board.registry(), "symbol", order="position") == first_seen


def test_a_redone_batch_reaches_neither_relay_output_twice(rig):
    path = MarketPath(rig.spark, QUOTES, rig.out, raw=rig.topic(QUOTES))

    rig.run(
        lambda: path.start_relay(ONCE, JobMetrics(rig.spark, rig.out)), "quote_topic"
    )

    for measured in (
        JobMetrics(rig.spark, rig.out).batches(),
        JobMetrics(rig.spark, rig.out).sources(),
    ):
        totals = measured.groupBy("sink").agg(
            F.count("*").alias("steps"), F.sum("numInputRows").alias("rows")
        )
        assert (
            collect_values(totals, "steps", "rows", order="sink")
            == [(INPUT_BATCH_COUNT, len(rig.tables["quote_topic"]))] * 2
        )
    sink = f"SELECT * EXCLUDE (sink) FROM ({jobs_sql.QUOTE_STREAM_JOB}) WHERE sink ="
    rig.expect(path.archive.read(rig.spark), f"{sink} 'archive'")
    rig.expect(
        payloads.decode(path.processed.read(rig.spark), ENRICHED_QUOTE),
        f"{sink} 'topic'",
    )
    with pytest.raises(ValueError, match="knows nothing of"):
        start_quote_relay(
            rig.spark, path.raw, path.archive, path.processed, f"{rig.out}/new", ONCE
        )


def test_a_whole_path_follows_frames_as_they_arrive(rig):
    path = MarketPath(rig.spark, BARS, rig.out)

    with path.start(
        FrameSource(rig.path("feed_frames")), replace(FOLLOW, trigger_seconds=0.2)
    ) as job:
        for number in range(INPUT_BATCH_COUNT):
            rig.deliver("feed_frames", number)
            job.catch_up()

    assert len(job.queries) == 4 and not any(query.isActive for query in job.queries)
    columns = [
        "symbol",
        "first_seq",
        "valid_bars",
        "rejected_bars",
        "max_volume",
        "last_close",
    ]
    rig.expect(path.board.symbols(), jobs_sql.FEED_TO_BAR_BOARD, columns)


def test_log_monitor_takes_each_file_once(rig):
    monitor = LogMonitor(rig.spark, rig.out)

    rig.run(
        lambda: monitor.start(LogFolder(rig.path("log_files"), "parquet"), ONCE),
        "log_files",
    )

    of_kind = f"SELECT * FROM ({jobs_sql.LOG_MONITOR_JOB}) WHERE kind ="
    key = ["file", "first_line"]
    rig.expect(monitor.batches.read(), f"{of_kind} 'progress'", [*key, "numInputRows"])
    rig.expect(monitor.sources.read(), f"{of_kind} 'progress'", [*key, "endOffset"])
    rig.expect(monitor.errors.read(), f"{of_kind} 'error'", [*key, "record"])
    rig.expect(monitor.warnings.read(), f"{of_kind} 'warn'", [*key, "record"])


def test_growing_logs_give_the_same_tables_wherever_writes_and_tasks_cut_them(rig):
    texts = {}
    for row in rig.tables["log_lines"]:
        texts[row["file"]] = (
            texts.get(row["file"], b"") + row["line"].encode() + b"\r\n"
        )
    logs = GrowingLogs(rig.path("logs"), bytes_per_task=9_000)
    monitor = LogMonitor(rig.spark, rig.out)

    for number in range(INPUT_BATCH_COUNT):
        for name, text in texts.items():
            file = Path(logs.path, name)
            file.parent.mkdir(exist_ok=True)
            with file.open("ab") as log:
                log.write(
                    text[
                        len(text)
                        * number
                        // INPUT_BATCH_COUNT : len(text)
                        * (number + 1)
                        // INPUT_BATCH_COUNT
                    ]
                )
        with monitor.start(logs) as job:
            job.catch_up()

    rig.expect(monitor.errors.read(), logs_sql.ERROR_FEED, ["file", "record"])
    rig.expect(monitor.warnings.read(), logs_sql.WARN_FEED, ["file", "record"])
    rig.expect(
        monitor.batches.read(), logs_sql.BATCH_METRICS, ["* EXCLUDE (first_line)"]
    )


def test_a_growing_log_can_be_joined_at_its_end(rig):
    file = Path(rig.path("logs"), "job.log")
    monitor = LogMonitor(rig.spark, rig.out)

    # Made-up log entries, the second of them half written at the first start.
    for text in ("2024 ERROR old\n2024 ERR", "OR new\n\tat a.b\n"):
        with file.open("a") as log:
            log.write(text)
        monitor.start(GrowingLogs(rig.path("logs")), replace(ONCE, start=LATEST)).wait()

    assert collect_values(
        monitor.errors.read(), "first_line", "record", order="first_line"
    ) == [(1, "2024 ERROR new\n\tat a.b")]


def test_the_newest_record_shows_at_once_and_rotation_loses_nothing(rig):
    file = Path(rig.path("logs"), "job.log")
    monitor = LogMonitor(rig.spark, rig.out)

    def errors_after(text, mode="a"):
        with file.open(mode) as log:
            log.write(text)
        monitor.start(GrowingLogs(rig.path("logs")), ONCE).wait()
        return sorted(
            collect_values(
                monitor.errors.read(),
                "file",
                "first_line",
                "record",
                order="first_line",
            )
        )

    # Made-up log entries.
    assert errors_after("2024 INFO up\n2024 ERROR a\n") == [
        ("job.log", 2, "2024 ERROR a")
    ]
    with file.open("a") as log:
        log.write("2024 ERROR b\n")
    file.rename(file.with_name("job.1.log"))
    rotated = [("job.log", 2, "2024 ERROR a"), ("job.log", 3, "2024 ERROR b")]
    assert errors_after("2024 ERROR c\n\tat c.d\n") == [
        *rotated,
        ("job.log", 4, "2024 ERROR c\n\tat c.d"),
    ]
    assert errors_after("2024 ERROR e\n", "w")[3:] == [("job.log", 6, "2024 ERROR e")]


def test_a_latest_start_skips_old_logs_but_not_those_of_a_later_pause(rig):
    logs = Path(rig.path("logs"))
    monitor = LogMonitor(rig.spark, rig.out)

    for name in ("old.log", "new.log", "newer.log"):
        # A made-up log entry.
        (logs / name).write_text(
            "2024-02-27 14:30:00,000 ERROR Task:1 - failed\n\tat a.b\n"
        )
        monitor.start(LogFolder(str(logs)), replace(ONCE, start=LATEST)).wait()

    assert collect_values(monitor.errors.read(), "file", order="file") == [
        "new.log",
        "newer.log",
    ]


def test_a_latest_start_skips_old_messages_but_not_those_of_a_later_pause(rig):
    path = MarketPath(rig.spark, BARS, rig.out, raw=rig.topic(BARS))

    for number in range(INPUT_BATCH_COUNT):
        rig.deliver("bar_topic", number)
        path.start_relay(replace(ONCE, start=LATEST)).wait()

    sent = [record["seq"] for record in rig.tables["bar_topic"]]
    assert (
        collect_values(path.processed.read(rig.spark), "seq")
        == sent[len(sent) // INPUT_BATCH_COUNT :]
    )


def test_ingest_reads_json_lines_filters_by_watchlist_and_quarantines(rig):
    bar = dict.fromkeys("ohlcvt", None) | {"T": "b"}
    frames = [json.dumps([bar | {"S": symbol}]) for symbol in ("B", "ZORVAX")] + ["[]"]
    lines = [
        json.dumps({"seq": seq, "value": frame}) for seq, frame in enumerate(frames)
    ]
    Path(rig.path("frames"), "capture.jsonl").write_text("\n".join(lines))
    topic = FolderTopic(f"{rig.out}/bars")
    quarantine = f"{rig.out}/quarantine"
    watchlists = load(rig.spark, rig.capture, "watchlists")

    source = FrameSource(rig.path("frames"), "json")
    start_ingest(
        rig.spark, source, None, topic, f"{rig.out}/c", ONCE, watchlists, quarantine
    ).wait()

    assert collect_values(topic.read(rig.spark), "seq") == [0]
    assert [
        row["reason"] for row in collect_rows(rig.spark.read.parquet(quarantine))
    ] == ["empty_array"]


def test_ingest_can_publish_every_message_in_order(rig):
    source = FrameSource(rig.path("feed_frames"))
    topic = FolderTopic(f"{rig.out}/bars")
    last = dict.fromkeys("ohlcvt") | {"T": "b", "S": "LAST"}
    huge = {
        "seq": 2**63 - 1,
        "value": json.dumps([0] * 70_000 + [last]),
        "received_at": MARKET_OPEN,
    }

    def start():
        return start_ingest(
            rig.spark, source, None, topic, f"{rig.out}/c", ONCE, every_message=True
        )

    rig.run(start, "feed_frames")
    write_table([huge], "feed_frames", f"{source.path}/huge.parquet")
    start().wait()

    expected = [
        *run_sql(f"{feed_sql.FEED_BARS_ALL} ORDER BY seq, pos", rig.capture),
        {"symbol": "LAST"},
    ]
    published = payloads.decode_bars(topic.read(rig.spark))
    assert collect_values(published, *BAR) == [
        tuple(map(bar.get, BAR)) for bar in expected
    ]


def test_the_failure_of_any_output_stops_the_job_and_is_raised(rig):
    rig.deliver("bar_topic", 0)
    records = rig.stream("bar_topic")
    failing = records.select(F.raise_error(F.lit("sink is full")))
    writers = {
        "good": records.writeStream.format("noop"),
        "bad": failing.writeStream.format("noop"),
    }

    job = start_writers(writers, rig.out, FOLLOW)

    with pytest.raises(StreamingQueryException, match="sink is full"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
