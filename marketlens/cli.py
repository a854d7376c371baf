"""The command line: one command per job. A topic is a folder, or kafka://servers/name."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from marketlens.functions.log_text import RECORD_PREFIX
from marketlens.operators.log_records import split_records
from marketlens.operators.payloads import decode_bars, decode_quotes
from marketlens.plans.catalog import all_queries
from marketlens.schemas import KINDS, QUOTES, WATCHLIST, ddl
from marketlens.session import build_session, materialize
from marketlens.sources.archive import bar_archive, quote_archive, trend_archive
from marketlens.sources.backlog import Stretch
from marketlens.sources.bar_tables import BarHistory
from marketlens.sources.captures import FrameSource
from marketlens.sources.exports import ArchiveExport
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.sources.log_folder import LogFolder
from marketlens.sources.topics import EARLIEST, LATEST, open_topic
from marketlens.streaming import aggregates, relays
from marketlens.streaming.alerts import AlertDispatcher
from marketlens.streaming.bar_quote_join import BarQuoteJoin
from marketlens.streaming.best_quotes import BestBidOffer
from marketlens.streaming.boards import BarBoard, Dashboards, QuoteBoard
from marketlens.streaming.dedup import QuoteDeduplicator
from marketlens.streaming.ingest import start_ingest
from marketlens.streaming.job import DEFAULT_STEP_MESSAGES, Job, RunOptions
from marketlens.streaming.logs import LogArchive, LogMonitor
from marketlens.streaming.metrics import JobMetrics, ProgressRecorder
from marketlens.streaming.paths import MarketPath
from marketlens.streaming.replays import IncidentTable
from marketlens.streaming.sessions import QuoteSessions
from marketlens.streaming.subscriptions import LiveSubscriptions
from marketlens.streaming.trends import PriceChanges, start_bar_analytics

Arguments = argparse.Namespace

# Per live aggregate: how it is defined, and how its topic is decoded.
_AGGREGATE_QUERIES = {
    "dqi": (aggregates.overall_quality, decode_quotes),
    "sliding-dqi": (aggregates.sliding_quality, decode_quotes),
    "latest-quotes": (aggregates.latest_quotes, decode_quotes),
    "symbol-state": (aggregates.symbol_state, decode_bars),
    "vwap": (aggregates.symbol_vwap, decode_bars),
}
_MESSAGE_TYPES_BY_NAME = {kind.name: kind for kind in KINDS}
_ARCHIVES = {"quote": quote_archive, "bar": bar_archive, "bar-analytics": trend_archive}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A streaming job blocks until it ends, and raises if any part of it fails."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    spark = spark or build_session(f"marketlens {args.command}")
    with ProgressRecorder(spark, args.progress) if args.progress else nullcontext():
        if job := args.run(spark, args):
            job.wait()


def ingest(spark: SparkSession, args: Arguments) -> Job:
    """Publish captured feed frames to the raw quote and bar topics."""
    watchlists = args.watchlists and spark.read.schema(ddl(WATCHLIST)).parquet(
        args.watchlists
    )
    if args.watchlist_changes:
        watchlists = LiveSubscriptions(
            spark, args.watchlist_changes, f"{args.checkpoint}/subscriptions"
        )
    topics = open_topic(args.quote_topic), open_topic(args.bar_topic)
    choices = {
        "watchlists": watchlists,
        "quarantine": args.quarantine,
        "every_message": args.every_message,
    }
    return start_ingest(
        spark,
        _build_frame_source(args),
        *topics,
        args.checkpoint,
        _build_run_options(args),
        **choices,
    )


def quotes(spark: SparkSession, args: Arguments) -> Job:
    """Enrich, archive and republish raw quotes."""
    return _relay(
        relays.start_quote_relay,
        quote_archive,
        spark,
        args,
        _build_job_metrics(spark, args),
    )


def bars(spark: SparkSession, args: Arguments) -> Job:
    """Archive and republish raw bars."""
    return _relay(
        relays.start_bar_relay,
        bar_archive,
        spark,
        args,
        _build_job_metrics(spark, args),
    )


def bar_analytics(spark: SparkSession, args: Arguments) -> Job:
    """Archive and republish valid bars with running VWAP and percentage change."""
    return _relay(start_bar_analytics, trend_archive, spark, args)


def quote_board(spark: SparkSession, args: Arguments) -> Job:
    """Keep the quote dashboard's tables."""
    return QuoteBoard(spark, args.output, args.name).start(
        open_topic(args.source), _build_run_options(args)
    )


def bar_board(spark: SparkSession, args: Arguments) -> Job:
    """Keep the bar dashboard's tables."""
    return BarBoard(spark, args.output, args.name).start(
        open_topic(args.source), _build_run_options(args)
    )


def dashboards(spark: SparkSession, args: Arguments) -> Job:
    """Keep both dashboards' tables, working off a backlog in arrival order."""
    topics = open_topic(args.quote_topic), open_topic(args.bar_topic)
    return Dashboards(spark, args.output).start(*topics, _build_run_options(args))


def path(spark: SparkSession, args: Arguments) -> Job:
    """Run every stage from feed frames to one dashboard's tables."""
    return MarketPath(spark, _MESSAGE_TYPES_BY_NAME[args.kind], args.output).start(
        _build_frame_source(args), _build_run_options(args)
    )


def log_monitor(spark: SparkSession, args: Arguments) -> Job:
    """Keep batch metric, source metric, error and warning tables over a log folder."""
    logs = (
        _build_log_tail_source(args)
        if args.growing
        else LogFolder(args.logs, args.format)
    )
    monitor = LogMonitor(spark, args.output, args.topic, args.partition, args.name)
    return monitor.start(logs, _build_run_options(args), args.record_prefix)


def log_archive(spark: SparkSession, args: Arguments) -> None:
    """Ship every record of growing and rotating logs into an archive, by day."""
    archive = LogArchive(spark, args.output, args.name)
    archive.start(
        _build_log_tail_source(args, fail_on_loss=not args.skip_lost),
        _build_run_options(args),
        args.record_prefix,
    ).wait()
    if args.ended:
        archive.flush()


def alert_dispatch(spark: SparkSession, args: Arguments) -> None:
    """Append each log's alerts once: in a digest when their window closes, or on their own if late."""
    timing = (args.window_seconds, args.delay_seconds)
    names = (args.digests_name, args.late_name)
    dispatcher = AlertDispatcher(spark, args.output, *timing, *names)
    dispatcher.start(
        _build_log_tail_source(args), _build_run_options(args), args.record_prefix
    ).wait()
    if args.ended:
        dispatcher.finish()


def alert_digest(spark: SparkSession, args: Arguments) -> Job:
    """Keep the errors and the warnings of each second of a log folder as one text."""
    options = _build_run_options(args)
    files = options.follow(
        spark, LogFolder(args.logs, args.format), f"{args.output}/checkpoint"
    )
    return aggregates.alert_digest().start(
        split_records(files, args.record_prefix), args.output, options
    )


def aggregate(spark: SparkSession, args: Arguments) -> Job:
    """Keep one current row per key of an aggregate over a topic."""
    define, decode = _AGGREGATE_QUERIES[args.table]
    table = define()
    naming = {"name": args.name} if args.name else {}
    if naming and not isinstance(table, aggregates.LiveAggregate):
        raise ValueError(
            f"{args.table} is read through the library, and takes no name."
        )
    return table.follow(
        spark,
        open_topic(args.source),
        decode,
        args.output,
        _build_run_options(args),
        **naming,
    )


def price_changes(spark: SparkSession, args: Arguments) -> Job:
    """Append each bar's change from its symbol's previous close to a table."""
    return PriceChanges(spark, args.output, args.name).start(
        open_topic(args.source), _build_run_options(args)
    )


def best_bid_offer(spark: SparkSession, args: Arguments) -> Job:
    """Append each symbol's best bid and offer over all exchanges to a table, after every quote."""
    market = BestBidOffer(spark, args.output, args.max_age_seconds, args.name)
    return market.start(open_topic(args.source), _build_run_options(args))


def dedup(spark: SparkSession, args: Arguments) -> Job:
    """Append each quote to a table once, however often it is delivered."""
    return QuoteDeduplicator(spark, args.output).start(
        open_topic(args.source), _build_run_options(args)
    )


def sessions(spark: SparkSession, args: Arguments) -> Job:
    """Keep each symbol's stretches of quote activity."""
    return QuoteSessions(spark, args.output, args.gap_seconds, args.name).start(
        open_topic(args.source), _build_run_options(args)
    )


def bar_quote_join(spark: SparkSession, args: Arguments) -> Job:
    """Keep each bar with the spread and imbalance of the quotes in its minute."""
    topics = open_topic(args.bar_topic), open_topic(args.quote_topic)
    return BarQuoteJoin(spark, args.output, args.name).follow(
        *topics, _build_run_options(args)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild symbols' days in a job's archive from its raw topic."""
    arguments = (
        spark,
        open_topic(args.source),
        _MESSAGE_TYPES_BY_NAME[args.kind],
        _ARCHIVES[args.kind](args.archive),
        args.day,
    )
    if not args.gaps_only:
        return relays.backfill(*arguments)
    for symbol, day, missing in (
        relays.fill_gaps(*arguments).orderBy("day", "symbol").toLocalIterator()
    ):
        print(f"{day} {symbol!r}: {missing} messages were missing")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a job's archive in place."""
    _ARCHIVES[args.kind](args.archive).compact(spark, days=args.day)


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders of an archive that compaction and backfill have replaced."""
    for folder in _ARCHIVES[args.kind](args.archive).unused_folders(spark):
        print(folder)


def export(spark: SparkSession, args: Arguments) -> None:
    """Publish both archives as plain Parquet tables, by day, or refresh the days that have changed."""
    for kind in _MESSAGE_TYPES_BY_NAME:
        archive = _ARCHIVES[kind](getattr(args, f"{kind}_archive"))
        name = getattr(args, f"{kind}_name")
        for change in ArchiveExport(spark, archive, args.output, kind, name).refresh():
            print(
                f"{kind} {change.day}: {change.rows} rows, {change.rows_before} before"
            )


def incidents(spark: SparkSession, args: Arguments) -> None:
    """Find where quote quality broke down, and replay those stretches of both raw topics into a table."""
    topics = map(open_topic, (args.quote_topic, args.bar_topic))
    table = IncidentTable(spark, args.output, args.name)
    found = table.investigate(
        *topics, args.bad_percent, args.margin_minutes, args.step_messages
    )
    for incident in found.orderBy("incident_start").toArrow().to_pylist():
        print(
            "{incident_start} to {incident_end}: {bad_minutes} bad minutes, DQI {dqi:.3f}".format(
                **incident
            )
        )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Replay ranges of seq or of time of a raw topic into a table."""
    stretches = [Stretch(*bounds) for bounds in args.seq] + [
        Stretch(None, None, *bounds) for bounds in args.time
    ]
    table = IncidentTable(spark, args.output, args.name)
    table.replay(
        open_topic(args.source),
        _MESSAGE_TYPES_BY_NAME[args.kind],
        stretches,
        args.step_messages,
    )


def append_history(spark: SparkSession, args: Arguments) -> None:
    """Append the bars of a topic to each symbol's stored history, as one load."""
    BarHistory(args.output).append(
        materialize(decode_bars(open_topic(args.source).read(spark))), args.origin
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a capture; show its first rows or write all as Parquet."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_run_options(args: Arguments) -> RunOptions:
    return RunOptions(
        **{option.name: getattr(args, option.name) for option in fields(RunOptions)}
    )


def _build_frame_source(args: Arguments) -> FrameSource:
    return FrameSource(args.frames, args.format)


def _build_log_tail_source(args: Arguments, fail_on_loss: bool = False) -> GrowingLogs:
    return GrowingLogs(
        args.logs,
        args.growing,
        bytes_per_batch=args.batch_bytes,
        fail_on_loss=fail_on_loss,
    )


def _build_job_metrics(spark: SparkSession, args: Arguments) -> JobMetrics | None:
    return args.metrics and JobMetrics(spark, args.metrics)


def _relay(
    start: Callable, archive_at: Callable, spark: SparkSession, args: Arguments, *more
) -> Job:
    source = open_topic(args.source)
    archive = archive_at(args.archive, symbol_buckets=args.symbol_buckets)
    return start(
        spark,
        source,
        archive,
        open_topic(args.topic),
        args.checkpoint,
        _build_run_options(args),
        *more,
    )


def _micros(text: str) -> int:
    """An ISO-8601 time, in UTC unless it names a zone, as microseconds since the Unix epoch."""
    time = datetime.fromisoformat(text)
    return (
        time.replace(tzinfo=time.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    ) // timedelta(microseconds=1)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add(
        run: Callable, *required: str, streams: bool = True, named: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run, progress=None)
        for option in required:
            command.add_argument(f"--{option}", required=True)
        if "frames" in required:
            command.add_argument(
                "--format", choices=("parquet", "json"), default="parquet"
            )
        elif streams:
            command.add_argument(
                "--start", choices=(EARLIEST, LATEST), help="of the first run"
            )
        if named:
            command.add_argument(
                "--name", help="of the output in the session's catalog"
            )
        if "logs" in required:
            command.add_argument(
                "--record-prefix",
                default=RECORD_PREFIX,
                help="how a record's first line starts",
            )
        if streams:
            command.set_defaults(start=EARLIEST)
            command.add_argument(
                "--once", action="store_true", help="process what is there and end"
            )
            command.add_argument(
                "--trigger-seconds", type=float, help="time between batches"
            )
            command.add_argument(
                "--batch-limit", type=int, help="log files or Kafka messages per batch"
            )
            command.add_argument(
                "--step-messages",
                type=int,
                default=DEFAULT_STEP_MESSAGES,
                help="messages per step",
            )
            command.add_argument(
                "--drop-replayed",
                action="store_true",
                help="pass over messages already counted",
            )
            command.add_argument(
                "--progress",
                metavar="FOLDER",
                help="keep Spark's report of every batch here",
            )
        return command

    command = add(ingest, "frames", "quote-topic", "bar-topic", "checkpoint")
    lists = command.add_mutually_exclusive_group()
    lists.add_argument(
        "--watchlists", help="publish only the symbols that this table names"
    )
    lists.add_argument(
        "--watchlist-changes",
        help="the same for lists that change, each from a given seq",
    )
    command.add_argument(
        "--quarantine", help="write the frames that publish nothing here"
    )
    command.add_argument(
        "--every-message", action="store_true", help="not only the first of each frame"
    )
    for run in (quotes, bars, bar_analytics):
        command = add(run, "source", "archive", "topic", "checkpoint")
        command.add_argument(
            "--symbol-buckets",
            type=int,
            help="folders per batch, for thousands of symbols",
        )
        if run is not bar_analytics:
            command.add_argument(
                "--metrics",
                metavar="FOLDER",
                help="keep each step's rows, quality and lag here",
            )
    for run in (quote_board, bar_board, price_changes):
        add(run, "source", "output", named=True)
    add(dedup, "source", "output")
    add(best_bid_offer, "source", "output", named=True).add_argument(
        "--max-age-seconds", type=float, default=10
    )
    add(path, "frames", "output").add_argument("kind", choices=_MESSAGE_TYPES_BY_NAME)

    def add_growing(
        run: Callable, pattern: str | None, named: bool = True
    ) -> argparse.ArgumentParser:
        command = add(run, "logs", "output", named=named)
        command.add_argument(
            "--growing",
            metavar="PATTERN",
            default=pattern,
            help="follow these files as they grow",
        )
        command.add_argument(
            "--batch-bytes",
            type=int,
            default=GrowingLogs.bytes_per_batch,
            help="of growing files",
        )
        return command

    command = add_growing(log_monitor, None)
    command.add_argument(
        "--topic", default=QUOTES.raw_topic, help="whose offsets to tabulate"
    )
    command.add_argument("--partition", default="0")
    for command in (command, add(alert_digest, "logs", "output")):
        command.add_argument("--format", choices=("text", "parquet"), default="text")
    command = add_growing(log_archive, GrowingLogs.pattern)
    command.add_argument(
        "--skip-lost",
        action="store_true",
        help="go on if a file is gone before it was read",
    )
    command.add_argument(
        "--ended",
        action="store_true",
        help="with --once: add each log's last record too",
    )
    command = add_growing(alert_dispatch, GrowingLogs.pattern, named=False)
    command.add_argument(
        "--ended", action="store_true", help="with --once: close all windows, for good"
    )
    for option in ("window", "delay"):
        command.add_argument(f"--{option}-seconds", type=float, default=1)
    for option in ("digests", "late"):
        command.add_argument(
            f"--{option}-name", help="of that table in the session's catalog"
        )
    add(aggregate, "source", "output", named=True).add_argument(
        "table", choices=_AGGREGATE_QUERIES
    )
    add(sessions, "source", "output", named=True).add_argument(
        "--gap-seconds", type=int, default=60
    )
    for run in (dashboards, bar_quote_join):
        add(run, "bar-topic", "quote-topic", "output", named=run is bar_quote_join)
    command = add(backfill, "source", "archive", streams=False)
    command.add_argument("kind", choices=_MESSAGE_TYPES_BY_NAME)
    command.add_argument(
        "--gaps-only",
        action="store_true",
        help="only add the messages that the archive lacks",
    )
    upkeep = [add(run, "archive", streams=False) for run in (compact, unused)]
    for one in upkeep:
        one.add_argument("kind", choices=_ARCHIVES)
    for one in (command, upkeep[0]):
        one.add_argument(
            "--day",
            type=date.fromisoformat,
            action="append",
            help="only this UTC day; may be repeated",
        )
    command = add(export, "quote-archive", "bar-archive", "output", streams=False)
    for kind in _MESSAGE_TYPES_BY_NAME:
        command.add_argument(
            f"--{kind}-name", help="of that table in the session's catalog"
        )

    command = add(
        incidents, "quote-topic", "bar-topic", "output", streams=False, named=True
    )
    command.add_argument(
        "--bad-percent",
        type=float,
        default=10,
        help="of incomplete quotes that a minute may have",
    )
    command.add_argument(
        "--margin-minutes",
        type=int,
        default=1,
        help="replayed on either side of a bad minute",
    )
    command.add_argument("--step-messages", type=int, default=DEFAULT_STEP_MESSAGES)
    command = add(replay, "source", "output", streams=False, named=True)
    command.add_argument("kind", choices=_MESSAGE_TYPES_BY_NAME)
    command.add_argument("--step-messages", type=int, default=DEFAULT_STEP_MESSAGES)
    for option, read in (("--seq", int), ("--time", _micros)):
        command.add_argument(
            option,
            type=read,
            nargs=2,
            action="append",
            default=[],
            metavar=("FROM", "UNTIL"),
        )
    add(append_history, "source", "output", "origin", streams=False)
    command = add(query, "data", streams=False)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    command.add_argument("--output")
    return parser
