"""Queries that replay captured data into a live table and return its final contents."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.log_records import split_records
from marketlens.operators.payloads import decode_bars, decode_quotes
from marketlens.operators.quotes import get_complete_quotes
from marketlens.schemas import BARS, QUOTE_MEASURES
from marketlens.session import new_run_folder, new_table_name
from marketlens.sources.captures import get_captured_topic, replay
from marketlens.streaming import aggregates
from marketlens.streaming.bar_quote_join import BarQuoteJoin
from marketlens.streaming.best_quotes import BestBidOffer
from marketlens.streaming.dedup import QuoteDeduplicator
from marketlens.streaming.job import ONCE, start_table_sink
from marketlens.streaming.logs import RecordAssembler
from marketlens.streaming.sessions import QuoteSessions
from marketlens.streaming.trends import PriceChanges


def stream_dqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total quote count, incomplete quote count and DQI over the raw quote stream."""
    return _materialize_aggregate(
        aggregates.overall_quality(),
        decode_quotes(replay(spark, data_dir, "quote_topic")),
    )


def stream_symbol_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol seen in the bar stream and its maximum valid volume."""
    return _materialize_aggregate(
        aggregates.symbol_state(), decode_bars(replay(spark, data_dir, "bar_topic"))
    )


def stream_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative VWAP over the entire bar stream."""
    return _materialize_aggregate(
        aggregates.symbol_vwap(), decode_bars(replay(spark, data_dir, "bar_topic"))
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest complete quote by event time."""
    return _materialize_aggregate(
        aggregates.latest_quotes(), replay(spark, data_dir, "quote_ticks")
    )


def stream_sliding_dqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's DQI and mean spread over five-minute windows that slide every minute."""
    return _materialize_aggregate(
        aggregates.sliding_quality(), replay(spark, data_dir, "quote_ticks")
    )


def stream_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate per-second text digests of errors and warnings across incoming log files."""
    return _materialize_aggregate(
        aggregates.alert_digest(), split_records(replay(spark, data_dir, "log_files"))
    )


def stream_percentage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming valid bar's percentage change from its symbol's previous close."""
    changes = PriceChanges(spark, new_run_folder(spark, "price-changes"))
    changes.start(get_captured_topic(data_dir, BARS), ONCE).wait()
    return changes.table.read()


def stream_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a stream of log lines into complete, classified records."""
    assembler = RecordAssembler(spark, new_run_folder(spark, "log-records"))
    assembler.start(replay(spark, data_dir, "log_lines"), ONCE).wait()
    assembler.flush()
    return assembler.records.read()


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote stream by dropping redelivered quotes."""
    deduplicator = QuoteDeduplicator(spark, new_run_folder(spark, "quote-dedup"))
    deduplicator.start(replay(spark, data_dir, "quote_ticks"), ONCE).wait()
    return deduplicator.read().drop("received_at")


def stream_bar_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the count, spread and imbalance of the quotes in the same minute."""
    join = BarQuoteJoin(spark, new_run_folder(spark, "bar-quote-join"))
    bars, quotes = (
        replay(spark, data_dir, name) for name in ("minute_bars", "quote_ticks")
    )
    join.start(bars, quotes, ONCE).wait()
    return join.table.read()


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quotes by symbol; gaps between sessions indicate inactivity or outages."""
    sessions = QuoteSessions(spark, new_run_folder(spark, "quote-sessions"))
    sessions.start(replay(spark, data_dir, "quote_ticks"), ONCE).wait()
    return sessions.table.read()


def best_bid_offer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's best bid and offer across exchanges, with spread and imbalance, after every quote."""
    best_bid_offer = BestBidOffer(spark, new_run_folder(spark, "best-bid-offer"))
    best_bid_offer.start(replay(spark, data_dir, "quote_ticks"), ONCE).wait()
    return best_bid_offer.table.read()


def stream_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append points for the three quote charts to a catalog table as raw quotes arrive, then read it by name."""
    points = get_complete_quotes(decode_quotes(replay(spark, data_dir, "quote_topic")))
    name = new_table_name("chart_points")
    columns = ("seq", "symbol", "timestamp", "bid_price", "ask_price")
    start_table_sink(
        points.select(*columns, *QUOTE_MEASURES),
        name,
        new_run_folder(spark, "chart-points"),
        ONCE,
    ).wait()
    return spark.table(name)


def _materialize_aggregate(
    aggregate: aggregates.LiveAggregate | aggregates.WindowedAggregate, rows: DataFrame
) -> DataFrame:
    folder = new_run_folder(rows.sparkSession, "live-aggregate")
    aggregate.start(rows, folder, ONCE).wait()
    return aggregate.read(rows.sparkSession, folder)
