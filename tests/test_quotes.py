from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.clock import event_time, to_utc_date
from marketlens.functions.market import random_tag
from marketlens.operators import quote_analytics, quotes
from marketlens.session import with_defaults
from tests.support import feed_time, quotes_table, collect_rows, table, collect_values

INT_MAX = 2**31 - 1
PRICES = st.none() | st.floats(allow_nan=False, allow_infinity=False)
SIZES = st.none() | st.integers(-2, 2) | st.integers(-INT_MAX - 1, INT_MAX)
BOOKS = {"ask_price": PRICES, "bid_price": PRICES, "ask_size": SIZES, "bid_size": SIZES}


def test_computes_metrics_completeness_and_running_dqi(spark):
    cases = [
        ({}, (0.01, 0.5, True, 0 / 1)),
        (
            {"bid_price": 101.0, "ask_size": 1, "bid_size": 3},
            (-0.01, -0.5, True, 0 / 2),
        ),
        ({"ask_price": 0.0}, (None, 0.5, False, 1 / 3)),
        ({"ask_size": 2, "bid_size": -2}, (0.01, None, False, 2 / 4)),
        ({"bid_price": None}, (None, 0.5, False, 3 / 5)),
        ({"bid_price": 0.0, "bid_size": 0}, (1.0, 1.0, True, 3 / 6)),
        ({"ask_size": INT_MAX, "bid_size": INT_MAX}, (0.01, 0.0, True, 3 / 7)),
        ({"timestamp": "", "symbol": None}, (0.01, 0.5, True, 3 / 8)),
        ({"timestamp": None}, (0.01, 0.5, False, 4 / 9)),
    ]
    df = quotes_table(spark, [overrides for overrides, _ in cases])

    result_df = quotes.running_quality(quotes.flag_complete(quotes.enrich(df)))

    actual = collect_values(
        result_df, "bid_ask_spread", "order_imbalance", "is_complete", "dqi"
    )
    assert actual == [expected for _, expected in cases]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.fixed_dictionaries(BOOKS), min_size=40))
def test_quote_is_complete_iff_spread_and_imbalance_are_not_null(spark, books):
    for quote in collect_rows(
        quotes.flag_complete(quotes.enrich(quotes_table(spark, books)))
    ):
        spread = quote["bid_ask_spread"]
        imbalance = quote["order_imbalance"]
        assert quote["is_complete"] == (spread is not None and imbalance is not None)
        if imbalance is not None and min(quote["ask_size"], quote["bid_size"]) >= 0:
            assert -1 <= imbalance <= 1


def test_quality_overview_returns_overall_row_for_empty_input(spark):
    assert collect_rows(quotes.quality_overview(quotes_table(spark, []))) == [
        {
            "scope": "all",
            "symbol": None,
            "total_quotes": 0,
            "missing_quotes": 0,
            "dqi": None,
        }
    ]


def test_event_time_parses_only_valid_timestamps_with_time_zone(spark):
    cases = {
        "2024-02-29T23:59:59.123456999Z": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2024-02-29T20:00:00-05:00": datetime(2024, 3, 1, 1),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "2023-02-29T10:00:00Z": None,
        "2024-02-29T23:59:60Z": None,
        "2024-02-29T10:00:00": None,
        "2024-02-29 10:00:00Z": None,
        "2024-02-29T10:00:00.1234567890Z": None,
        "2024-02-29T10:00:00Z\n": None,
        "1709309348178": None,
    }
    df = quotes_table(spark, [{"timestamp": text} for text in cases])

    result_df = df.withColumn("time", event_time()).withColumn(
        "day", to_utc_date("time")
    )

    assert collect_values(result_df, "time", "day") == [
        (ts, ts and ts.date()) for ts in cases.values()
    ]


def test_random_tag_is_uniform_and_deterministic(spark):
    seq_df = spark.range(0, 10_100_000, 100).select(F.col("id").alias("seq"))

    def count_by_tag(df):
        return dict(df.groupBy(random_tag()).count().collect())

    counts = count_by_tag(seq_df)
    assert sorted(counts) == list(range(101))
    assert all(850 < count < 1150 for count in counts.values())
    assert count_by_tag(seq_df.repartition(3)) == counts


def test_time_weighting_uses_last_quote_per_timestamp(spark):
    df = quotes_table(
        spark,
        [
            {"timestamp": feed_time(0), "bid_price": 50.0},
            {"timestamp": feed_time(4), "bid_price": 10.0},
            {"timestamp": feed_time(0), "bid_price": 99.0},
            {"timestamp": feed_time(3), "bid_price": 95.0},
        ],
    )

    [daily_row] = collect_rows(quote_analytics.time_weighted_measures(df))

    assert (daily_row["quotes"], daily_row["covered_us"]) == (4, 240_000_000)
    assert daily_row["weighted_spread"] == pytest.approx((3 * 0.01 + 0.05) / 4)


def test_crossed_episode_ends_on_equal_prices_but_not_on_null_prices(spark):
    bids = [101.0, None, 102.0, 100.0, 103.0]
    df = quotes_table(spark, [{"bid_price": bid} for bid in bids])

    episodes_df = quote_analytics.find_crossed_episodes(df).withColumn(
        "open", F.isnull("ended_at")
    )

    actual = collect_values(
        episodes_df, "first_seq", "last_seq", "quotes", "open", order="first_seq"
    )
    assert actual == [(0, 2, 2, False), (4, 4, 1, True)]


def test_downsampling_keeps_bucket_endpoints_and_extrema(spark):
    bids = [99.0, 99.0, 90.0, 99.5, 99.5, 99.0, 98.0, 98.0, 98.0, 98.0, 98.0, 98.0]
    df = quotes_table(spark, [{"bid_price": bid} for bid in bids])

    downsampled_df = quote_analytics.downsample_spread(df, buckets=2)

    assert collect_values(downsampled_df, "position") == [0, 2, 3, 5, 6, 11]


def test_results_do_not_depend_on_ansi_mode(spark):
    df = table(
        spark,
        {
            "seq": "bigint",
            "ask_price": "double",
            "bid_price": "double",
            "ask_size": "int",
            "bid_size": "int",
        },
        [
            {
                "seq": 0,
                "ask_price": 0.0,
                "bid_price": 1.0,
                "ask_size": INT_MAX,
                "bid_size": 1,
            }
        ],
    )
    with with_defaults(spark, {"spark.sql.ansi.enabled": "false"}):
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"
        actual = collect_values(quotes.enrich(df), "bid_ask_spread", "order_imbalance")
    assert actual == [(None, (INT_MAX - 1) / (INT_MAX + 1))]
