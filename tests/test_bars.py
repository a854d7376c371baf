import random

import pytest

from marketlens.operators import bars, candles
from marketlens.operators.quotes import named
from marketlens.operators.smoothing import with_ema
from tests.support import bars_table, feed_time, collect_rows, collect_values

ARRIVALS = [
    {"symbol": "A", "close_price": 10.0, "volume": 100.0},
    {"symbol": "B", "close_price": 20.0, "volume": 0.0, "timestamp": ""},
    {"symbol": "A", "close_price": 15.0, "volume": 300.0},
    {"symbol": None, "close_price": 10.0, "volume": 100.0},
    {"symbol": "A", "close_price": None, "volume": 900.0},
    {"symbol": "A", "close_price": 12.0, "volume": 100.0},
    {"symbol": "C", "close_price": -5.0, "volume": 10.0, "timestamp": " "},
]


def test_bars_are_valid_rejected_or_ignored(spark):
    bars_df = bars_table(spark, ARRIVALS)

    assert collect_values(bars.valid_bars(bars_df), "seq") == [0, 2, 5, 6]
    assert collect_values(bars.rejected_bars(bars_df), "seq", "failed_fields") == [
        (1, "timestamp,volume"),
        (4, "close_price"),
    ]
    assert collect_values(named(bars_df), "seq") == [0, 1, 2, 4, 5, 6]


def test_history_and_trends_skip_invalid_bars(spark):
    result = bars.with_trends(bars.history(bars_table(spark, ARRIVALS)))

    assert collect_values(
        result, "position", "max_volume", "percentage_change", "vwap"
    ) == [
        (0, 100.0, None, 10.0),
        (1, 300.0, 50.0, 13.75),
        (2, 300.0, -20.0, 13.4),
        (0, 10.0, None, -5.0),
    ]


def test_symbols_register_before_validation(spark):
    registry = bars.registry(bars_table(spark, ARRIVALS))

    actual = collect_values(
        registry, "symbol", "valid_bars", "volume_axis_max", order="position"
    )
    assert actual == [("A", 3, 150.0), ("B", 0, None), ("C", 1, 5.0)]


def test_vwap_is_null_when_total_volume_is_zero(spark):
    [totals] = collect_rows(
        bars.vwap_totals(bars_table(spark, [{"volume": 5.0}, {"volume": -5.0}]))
    )

    assert (totals["total_volume"], totals["vwap"]) == (0.0, None)


@pytest.mark.parametrize("span", [1, 2, 20, 10**7])
def test_ema_matches_recursive_formula_across_chunks(spark, span):
    rng = random.Random(span)
    closes = [
        rng.choice([1e12, -3.0] + [rng.uniform(1, 200)] * 300) for _ in range(6000)
    ]
    overrides = [
        {
            "symbol": "B" if index % 7 == 0 else "A",
            "seq": index * 10**4,
            "close_price": close,
        }
        for index, close in enumerate(closes)
    ]
    alpha = 2 / (span + 1)
    ema_by_symbol = {}
    expected = []
    for bar in overrides:
        close, prev_ema = bar["close_price"], ema_by_symbol.get(bar["symbol"])
        ema_by_symbol[bar["symbol"]] = (
            close if prev_ema is None else alpha * close + (1 - alpha) * prev_ema
        )
        expected.append(ema_by_symbol[bar["symbol"]])

    result = with_ema(bars_table(spark, overrides), span=span)

    assert collect_values(result, "ema") == pytest.approx(expected, rel=1e-9)


def test_resample_uses_latest_revision_of_each_minute(spark):
    bars_df = bars_table(
        spark,
        [
            {"timestamp": feed_time(1), "close_price": 1.0, "volume": 1.0},
            {"timestamp": feed_time(0), "open_price": 7.0, "volume": 2.0},
            {"timestamp": feed_time(1.5), "close_price": 3.0, "volume": 4.0},
            {"timestamp": feed_time(5), "volume": 8.0},
        ],
    )

    resampled_df = candles.resample(candles.build_minute_candles(bars_df), widths=[5])

    actual = collect_values(
        resampled_df,
        "open_price",
        "close_price",
        "volume",
        "bars",
        order="period_start",
    )
    assert actual == [(7.0, 3.0, 6.0, 2), (10.0, 10.0, 8.0, 1)]
    with pytest.raises(ValueError, match="divide a day"):
        candles.resample(bars_df, widths=[7])


def test_volume_spike_requires_full_lookback_which_may_span_weeks(spark):
    volumes = [1.0, 50.0, 1.0, 3.0, 10.0, 32.4]
    bars_df = bars_table(
        spark,
        [
            {"timestamp": feed_time(9000 * i), "volume": v}
            for i, v in enumerate(volumes)
        ],
    )

    spikes = candles.find_volume_spikes(
        candles.build_minute_candles(bars_df), lookback=2
    )

    assert collect_values(spikes, "volume", "baseline", order="minute") == [(10.0, 2.0)]
