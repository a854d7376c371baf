"""Compare sketch estimates with exact results, using enough rows to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import sketches
from marketlens.plans import logs
from marketlens.plans.shared_sql import STORED_REPORTS
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    quotes_table,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def quotes(spark):
    """Return quotes spanning two days, with a few frequent symbols, a long tail of rare ones and some edge cases."""
    row_id = F.col("id")
    hash_bucket = F.pmod(F.xxhash64(row_id), F.lit(1000))
    symbol = (
        F.when(hash_bucket < 330, "HOT")
        .when(hash_bucket < 342, "")
        .when(hash_bucket < 346, "UNDER_HALF")
        .when(hash_bucket < 350, None)
        .otherwise(F.concat(F.lit("S"), row_id % 40_000))
    )
    return spark.range(0, 120_000, numPartitions=6).select(
        row_id.alias("seq"),
        symbol.alias("symbol"),
        F.lit(100.0).alias("ask_price"),
        F.when(
            row_id % 97 > 0, 101 - F.pmod(F.hash(row_id), F.lit(50_000)) / 10_000
        ).alias("bid_price"),
        F.lit(1).alias("ask_size"),
        F.lit(1).alias("bid_size"),
        F.lit("").alias("timestamp"),
        F.timestamp_seconds(F.lit(int(MARKET_OPEN.timestamp())) + row_id * 0.4).alias(
            "received_at"
        ),
    )


@pytest.fixture(scope="module")
def named_rows(quotes):
    return [row for row in collect_rows(quotes) if row["symbol"] is not None]


def assert_near_ranks(estimates, values):
    values = sorted(values)
    for estimate, quantile in zip(estimates, sketches.QUANTILES.values(), strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.005) * len(values)
        assert upper_rank >= (quantile - 0.005) * len(values)


def test_spread_quantile_rank_error_is_within_half_a_percent(quotes, named_rows):
    spreads = defaultdict(list)
    for row in named_rows:
        if row["bid_price"] is not None:
            spreads[row["symbol"], row["received_at"].date()].append(
                (100 - row["bid_price"]) / 100
            )

    estimates = collect_rows(sketches.spread_quantiles(quotes))

    assert {(row["symbol"], row["day"]): row["quotes"] for row in estimates} == {
        key: len(values) for key, values in spreads.items()
    }
    for row in estimates:
        assert_near_ranks(
            [row[name] for name in sketches.QUANTILES],
            spreads[row["symbol"], row["day"]],
        )


def test_distinct_counts_are_within_tolerance_and_unaffected_by_duplicates(
    quotes, named_rows
):
    rows_by_period = defaultdict(list)
    for row in named_rows:
        hour = row["received_at"].replace(minute=0, second=0, microsecond=0)
        for key in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            rows_by_period[key].append((row["symbol"], row["bid_price"]))

    estimates_df = sketches.estimate_active_symbols(quotes)

    actual = {
        (row["scope"], row["period_start"]): row for row in collect_rows(estimates_df)
    }
    assert actual.keys() == rows_by_period.keys()
    for key, rows in rows_by_period.items():
        assert actual[key]["quotes"] == len(rows)
        assert actual[key]["symbols"] == pytest.approx(
            len({symbol for symbol, _ in rows}), rel=0.05
        )
        price_levels = {row for row in rows if row[1] is not None}
        assert actual[key]["price_levels"] == pytest.approx(len(price_levels), rel=0.05)
    estimates_with_duplicates_df = sketches.estimate_active_symbols(
        quotes.union(quotes).repartition(5)
    )
    assert_same_rows(
        estimates_with_duplicates_df.drop("quotes"), estimates_df.drop("quotes")
    )


def test_active_symbol_counts_are_zero_for_empty_input(spark):
    assert collect_rows(sketches.estimate_active_symbols(quotes_table(spark, []))) == [
        {
            "scope": "all",
            "period_start": None,
            "quotes": 0,
            "symbols": 0,
            "price_levels": 0,
        }
    ]


def test_frequent_symbols_exceed_one_percent_of_daily_quotes(quotes, named_rows):
    symbol_counts = Counter(
        (row["received_at"].date(), row["symbol"]) for row in named_rows
    )
    totals = Counter(row["received_at"].date() for row in named_rows)

    frequent_symbols = collect_rows(sketches.find_frequent_symbols(quotes))

    assert sorted((row["day"], row["symbol"]) for row in frequent_symbols) == sorted(
        (day, symbol) for day in totals for symbol in ("", "HOT")
    )
    for row in frequent_symbols:
        assert row["day_quotes"] == totals[row["day"]]
        assert (
            abs(row["estimated_quotes"] - symbol_counts[row["day"], row["symbol"]])
            <= 0.0025 * totals[row["day"]]
        )


def test_phase_quantiles_aggregate_across_all_logs(spark, awkward_capture):
    query = f"""
        WITH {STORED_REPORTS}
        SELECT batch_start::DATE AS day, phase, list(spent) AS durations
        FROM (SELECT *, json_extract_string(report, '/durationMs/' || phase)::BIGINT AS spent
            FROM (SELECT *, unnest(json_keys(report, '$.durationMs')) AS phase FROM reports))
        WHERE batch_start IS NOT NULL AND spent IS NOT NULL GROUP BY ALL"""
    durations = {
        (row["day"], row["phase"]): row["durations"]
        for row in run_sql(query, awkward_capture)
    }

    estimates = collect_rows(
        logs.batch_latency_quantiles_approx(spark, awkward_capture)
    )

    assert {(row["day"], row["phase"]): row["reports"] for row in estimates} == {
        key: len(values) for key, values in durations.items()
    }
    for row in estimates:
        assert_near_ranks(
            [row[f"{name}_ms"] for name in sketches.QUANTILES],
            durations[row["day"], row["phase"]],
        )
