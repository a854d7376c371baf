"""Test the catalog queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import timedelta

import pytest

from marketlens.plans.catalog import all_queries
from marketlens.schemas import OHLCV
from tests.awkward import write_capture
from tests.support import MARKET_OPEN, assert_same_rows, feed_time, collect_rows

DAY = MARKET_OPEN.date()


def at(minutes):
    return MARKET_OPEN.replace(tzinfo=None) + timedelta(minutes=minutes)


def quote(symbol, minute, ask, bid, sizes=(3, 1), codes=("V", "N"), arrives=2):
    top_of_book = {
        "ask_price": ask,
        "bid_price": bid,
        "ask_size": sizes[0],
        "bid_size": sizes[1],
    }
    timestamps = {
        "timestamp": feed_time(minute),
        "received_at": MARKET_OPEN + timedelta(minutes=arrives),
    }
    return (
        {"symbol": symbol, "ask_exchange_code": codes[0], "bid_exchange_code": codes[1]}
        | top_of_book
        | timestamps
    )


def bar(symbol, minute, *values):
    return {
        "symbol": symbol,
        "timestamp": feed_time(minute),
        "received_at": MARKET_OPEN,
    } | dict(zip(OHLCV, values))


def report(batch_id, start_offset, end_offset, lag, run="r1", **durations):
    offsets = {"startOffset": start_offset, "endOffset": end_offset, "latestOffset": 50}
    source = {
        field: {"symbol_topic": {"0": offset}} for field, offset in offsets.items()
    }
    source["metrics"] = {"maxOffsetsBehindLatest": str(lag)}
    fields = {
        "id": "q",
        "runId": run,
        "batchId": batch_id,
        "timestamp": feed_time(batch_id),
        "durationMs": durations,
    }
    progress_json = json.dumps(fields | {"sources": [source]})
    return f"2024-02-27 14:30:00,000 INFO  Run:1 - Streaming query made progress: {progress_json}"


WIRE_QUOTE = {
    "T": "q",
    "S": "A",
    "ax": "V",
    "ap": 2.5,
    "as": 3,
    "bx": None,
    "bp": "2",
    "bs": 1,
    "t": "now",
    "z": "C",
}
WIRE_BAR = dict.fromkeys("ohlcvt") | {"T": "b", "S": "B"}
QUOTE_TICKS = [
    quote("A", 0.5, 100.0, 99.0),
    quote("A", 0.25, 100.0, 102.0, sizes=(1, 1)),
    quote("A", 1.5, 0.0, 99.0, codes=("V", None), arrives=1),
    quote("A", 1.75, 104.0, 103.0, sizes=(1, 3)),
    quote(None, 0, 100.0, 96.0, codes=(None, "N")),
]
MINUTE_BARS = [
    bar("A", 0, 9.0, 9.0, 9.0, 9.0, 9.0),
    bar("A", 0, 10.0, 10.0, 10.0, 10.0, 100.0),
    bar("A", 1, 10.0, 20.0, 10.0, 20.0, 300.0),
    bar("A", 2, 20.0, 20.0, 10.0, 10.0, 100.0),
    bar("A", 5, 10.0, 12.0, 10.0, 12.0, 500.0),
    bar("A", 3, 10.0, 10.0, 10.0, 10.0, 0.0),
    bar("B", 4.5, 8.0, 5.0, 6.0, 4.0, -1.0),
]
LOG = [
    report(0, 0, 10, 0, addBatch=30, walCommit=10, triggerExecution=99),
    report(1, 15, 20, 4, addBatch=50),
    report(2, 18, 30, 7, run="r2", walCommit=10),
    report(3, 30, 50, 0, run="r2"),
    "2024-02-27 14:59:59,999 WARN  Task:9 - ERROR while writing",
    "a.OuterException: x",
    "Caused by: b.RootError",
    "2024-02-27 15:00:00,000 WARN  Task:9 - slow",
]
HOUR = at(-30)

EXPECTED = {
    "quote_lateness": [("A", 4, -30_000_000, 105_000_000, 45_000_000.0, 1, 15_000_000)],
    "quote_minute_summary": [
        ("A", at(0), 2, 0, 0.0, -0.005, -0.02, 0.01, 0.25, 99.0, 100.0),
        ("A", at(1), 2, 1, 0.5, 1 / 104, 1 / 104, 1 / 104, -0.5, 103.0, 104.0),
    ],
    "exchange_quote_quality": [
        ("pair", "V", "N", 3, 0, 0.0, 1, (1 / 104 - 0.01) / 3),
        ("pair", "V", None, 1, 1, 1.0, 0, None),
        ("pair", None, "N", 1, 0, 0.0, 0, 0.04),
        ("ask", "V", None, 4, 1, 0.25, 1, (1 / 104 - 0.01) / 3),
        ("ask", None, None, 1, 0, 0.0, 0, 0.04),
        ("bid", None, "N", 4, 0, 0.0, 1, (1 / 104 + 0.03) / 4),
        ("bid", None, None, 1, 1, 1.0, 0, None),
        ("all", None, None, 5, 1, 0.2, 1, (1 / 104 + 0.03) / 4),
    ],
    # Only the first quote has a subsequent quote: 75 seconds later, past the 1, 10 and 60 second horizons.
    "imbalance_price_response": [
        ("A", seconds, 7, 1, 0, 0, 0.0) for seconds in (1, 10, 60)
    ],
    "bar_gaps": [("A", at(3), at(4), 2)],
    "bar_minute_grid": [
        ("A", at(0), 10.0, 10.0, 10.0, 10.0, 100.0, 0),
        ("A", at(1), 10.0, 20.0, 10.0, 20.0, 300.0, 0),
        ("A", at(2), 20.0, 20.0, 10.0, 10.0, 100.0, 0),
        ("A", at(3), 10.0, 10.0, 10.0, 10.0, 0.0, 1),
        ("A", at(4), 10.0, 10.0, 10.0, 10.0, 0.0, 2),
        ("A", at(5), 10.0, 12.0, 10.0, 12.0, 500.0, 0),
        ("B", at(4), 8.0, 5.0, 6.0, 4.0, -1.0, 0),
        ("B", at(5), 4.0, 4.0, 4.0, 4.0, 0.0, 1),
    ],
    "session_vwap": [
        ("A", at(0), 10.0, 100.0, 10.0, 0.0),
        ("A", at(1), 20.0, 400.0, 17.5, 100 / 7),
        ("A", at(2), 10.0, 500.0, 16.0, -37.5),
        ("A", at(5), 12.0, 1000.0, 14.0, -100 / 7),
        ("B", at(4), 4.0, -1.0, 4.0, 0.0),
    ],
    "rolling_volatility": [
        ("A", at(1), 100.0, 1, None),
        ("A", at(2), -50.0, 2, 75 * 2**0.5),
    ],
    "daily_top_movers": [
        (DAY, "gainer", 1, "A", 10.0, 12.0, 20.0),
        (DAY, "loser", 1, "B", 8.0, 4.0, -50.0),
    ],
    "bar_consistency_audit": [(6, "B", feed_time(4.5), True, True, True, True, True)],
    "daily_symbol_report": [
        ("A", DAY, 4, 0.25, (1 / 104 - 0.01) / 3, 5, 1, 1009.0, 14_081 / 1009),
        ("B", DAY, 0, None, None, 1, 0, -1.0, 4.0),
    ],
    "distinct_symbols": [("quote", "A"), ("quote", None), ("bar", "A"), ("bar", "B")],
    "frame_loss_audit": [("quote", "A", 3, 1, 2, 2 / 3), ("bar", "B", 1, 1, 0, 0.0)],
    "subscription_coverage": [
        ("quote", "A", 2, 4, at(2), "live"),
        ("quote", "B", 1, 0, None, "silent"),
        ("bar", "A", 0, 6, at(0), "unsubscribed"),
        ("bar", "B", 1, 1, at(0), "live"),
    ],
    "source_offsets_all": [
        ("job", line, 0, "symbol_topic", "0", start, end, 50, consumed, backlog)
        for line, start, end, consumed, backlog in (
            (1, 0, 10, 10, 40),
            (2, 15, 20, 5, 30),
            (3, 18, 30, 12, 20),
            (4, 30, 50, 20, 0),
        )
    ],
    "log_level_rollup": [
        (3, HOUR, "INFO", "Run", 4, 4, 0, 0),
        (3, HOUR, "WARN", "Task", 1, 3, 1, 0),
        (3, at(30), "WARN", "Task", 1, 1, 0, 1),
        (2, HOUR, "INFO", None, 4, 4, 0, 0),
        (2, HOUR, "WARN", None, 1, 3, 1, 0),
        (2, at(30), "WARN", None, 1, 1, 0, 1),
        (1, HOUR, None, None, 5, 7, 1, 0),
        (1, at(30), None, None, 1, 1, 0, 1),
        (0, None, None, None, 6, 8, 1, 1),
    ],
    "exception_summary": [
        (
            "a.OuterException",
            "b.RootError",
            1,
            1,
            *[at(30) - timedelta(milliseconds=1)] * 2,
        )
    ],
    "batch_phase_breakdown": [
        ("job", "q", "addBatch", 2, 80, 50, 0.8),
        ("job", "q", "walCommit", 2, 20, 10, 0.2),
    ],
    "consumer_lag_episodes": [("job", "q", 2, 3, 2, 7.0, at(1), True)],
    "offset_continuity_audit": [
        ("job", 2, "q", 10, 15, "skipped", 5, False),
        ("job", 3, "q", 20, 18, "replayed", 2, True),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def add_ingest_metadata(rows):
        return [
            {"seq": seq, "received_at": MARKET_OPEN} | row
            for seq, row in enumerate(rows)
        ]

    quote_without_tape = {key: value for key, value in WIRE_QUOTE.items() if key != "z"}
    frames = [[WIRE_QUOTE, WIRE_QUOTE], [WIRE_BAR, WIRE_QUOTE], [quote_without_tape]]
    payloads = [
        b'{"ask_size": 1, "symbol": ""}',
        b'{"ask_size": "1", "symbol": null}',
        b'{"Symbol": "A"}',
        b"[]",
    ]
    tables = {
        "quote_ticks": add_ingest_metadata(QUOTE_TICKS),
        "minute_bars": add_ingest_metadata(MINUTE_BARS),
        "feed_frames": add_ingest_metadata(
            {"value": json.dumps(frame)} for frame in frames
        ),
        "quote_topic": add_ingest_metadata({"value": payload} for payload in payloads),
        "watchlists": [{"list_id": 1, "quote_symbols": ["A", "A", None]}] * 2
        + [{"list_id": 2, "quote_symbols": ["A", "B"], "bar_symbols": ["B"]}],
        "log_lines": [
            {"file": "job", "line_no": n, "line": line} for n, line in enumerate(LOG, 1)
        ],
    }
    capture_dir = write_capture(tables, str(tmp_path_factory.mktemp("worked")))
    return lambda name: all_queries()[name](spark, capture_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(run, name):
    result_df = run(name)

    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )


def test_leading_quote_in_frame_is_normalized(run):
    (normalized_quote,) = collect_rows(run("normalize_quotes"))

    assert 0 <= normalized_quote.pop("random") <= 100
    assert normalized_quote == (
        {"seq": 0, "message_type": "q", "symbol": "A", "timestamp": "now", "tape": "C"}
        | {"ask_exchange_code": "V", "ask_price": 2.5, "ask_size": 3}
        | {"bid_exchange_code": None, "bid_price": None, "bid_size": 1}
    )


def test_field_profile_distinguishes_absent_null_and_mistyped_fields(run):
    counts = {
        (row["kind"], row["field"]): (
            row["absent"],
            row["null_values"],
            row["mistyped"],
            row["well_typed"],
        )
        for row in collect_rows(run("payload_field_profile"))
    }

    assert len(counts) == 16
    assert counts["quote", "ask_size"] == (1, 0, 1, 1) and counts[
        "quote", "symbol"
    ] == (1, 1, 0, 1)
    assert counts["quote", "timestamp"] == (3, 0, 0, 0) and counts["bar", "volume"] == (
        0,
        0,
        0,
        0,
    )
