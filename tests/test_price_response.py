"""Tests for post-quote price moves: correct at any target time, without shuffling one row per horizon."""

import random
from collections import defaultdict
from statistics import median

import pytest

from marketlens.operators import price_response
from marketlens.session import materialize
from tests.support import MARKET_OPEN, assert_same_rows, feed_time, quotes_table

_DAY_SECONDS = 86_400
_SECONDS_TO_MIDNIGHT = _DAY_SECONDS - int(MARKET_OPEN.timestamp()) % _DAY_SECONDS


def _make_quote(
    symbol: str | None, second: int, bid: float, ask_size: int | None = 3
) -> dict:
    prices = {"bid_price": bid, "ask_price": bid + 1}
    return {
        "symbol": symbol,
        "timestamp": feed_time(second / 60),
        "ask_size": ask_size,
    } | prices


def _reference_price_response(
    ticks: list[tuple], horizons: tuple[int, ...]
) -> list[dict]:
    moves_by_group = defaultdict(list)
    for _, symbol, second, bid, ask_size in ticks:
        mid_prices = [
            (ts, seq, price + 0.5)
            for seq, tick_symbol, ts, price, _ in ticks
            if tick_symbol == symbol
        ]
        day_end = max(
            ts
            for ts, _, _ in mid_prices
            if (ts < _SECONDS_TO_MIDNIGHT) == (second < _SECONDS_TO_MIDNIGHT)
        )
        for horizon in set(horizons):
            if second + horizon <= day_end:
                latest = max(
                    (mid for mid in mid_prices if mid[0] <= second + horizon),
                    default=None,
                )
                move = latest and (latest[2] - bid - 0.5) / (bid + 0.5) * 10_000
                moves_by_group[symbol, horizon, 10 * ask_size // (ask_size + 1)].append(
                    move
                )
    return [
        dict(zip(("symbol", "horizon_seconds", "band"), group))
        | {
            "quotes": len(moves),
            "ups": sum(move > 0 for move in moves),
            "downs": sum(move < 0 for move in moves),
        }
        | {"median_move_bps": median(moves)}
        for group, moves in moves_by_group.items()
    ]


@pytest.mark.parametrize("horizons", [(1, 10, 60, 300), (0, 60, 60, 900, 4_000)])
def test_price_moves_match_reference_across_gaps_duplicates_and_midnight(
    spark, horizons
):
    rng = random.Random(7)
    offsets = (-301, -300, -60, -1, 0, 1, 299, 300)
    boundary_seconds = [
        quarter * 900 + offset for quarter in (0, 1, 2, 7, 38, 39) for offset in offsets
    ]
    seconds = boundary_seconds * 3 + [rng.randrange(3_000) for _ in range(150)]
    base_ticks = [
        (rng.choice(["A", "a", ""]), ts, 90.0 + rng.randrange(9), rng.choice([1, 3]))
        for ts in seconds
    ]
    ticks = [(seq, *tick) for seq, tick in enumerate(base_ticks + base_ticks[::5])]
    invalid_rows = [
        _make_quote(None, 5, 50.0),
        _make_quote("A", 5, 50.0, None),
        _make_quote("A", 5, 50.0) | {"timestamp": None},
    ]
    duplicate_seq_ticks = ticks[::7]
    rows = [
        _make_quote(*tick) | {"seq": seq} for seq, *tick in ticks + duplicate_seq_ticks
    ] + invalid_rows

    result_df = price_response.summarize_by_imbalance(
        quotes_table(spark, rows), horizons
    )
    assert_same_rows(
        result_df, _reference_price_response(ticks + duplicate_seq_ticks, horizons)
    )


def test_result_is_empty_without_valid_quotes(spark):
    assert price_response.summarize_by_imbalance(
        quotes_table(spark, [_make_quote(None, 0, 50.0)])
    ).isEmpty()


def _count_shuffled_rows(plan) -> int:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_quotes_are_not_shuffled_once_per_horizon(spark, monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        shuffled_row_counts.append(
            _count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialized_df

    monkeypatch.setattr(price_response, "materialize", materialize_spy)
    quotes = [_make_quote("A", second, 90.0 + second % 7) for second in range(3_600)]
    price_response.summarize_by_imbalance(quotes_table(spark, quotes))
    assert 0 < sum(shuffled_row_counts) < 6 * len(quotes)
