"""Check models against brute-force references, injected patterns and held-out data. All input is synthetic."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from marketlens.models import anomalies, liquidity, next_move
from marketlens.models.clipping import sigma_clip_spreads
from marketlens.models.components import connected_components
from marketlens.models.comovement import find_correlated_groups
from marketlens.models.templates import mine_templates
from marketlens.operators.candles import build_minute_candles
from marketlens.operators.log_records import split_records
from marketlens.plans import learning
from marketlens.schemas import LOG_FILE
from tests.support import (
    assert_same_rows,
    bars_table,
    feed_time,
    quotes_table,
    collect_rows,
    table,
    collect_values,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: (min(members), len(members)) for node, members in components.items()}


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = random.Random(3)
    bids = {
        "A": [round(rng.gauss(99, 0.2), 2) for _ in range(400)]
        + [-1e9, 20.0, 104.0, 104.0],
        "": [99.9] * 30,
        "ONE": [5.0],
        "ON_THE_LIMIT": [50.0] * 49 + [75.0] * 4,
    }
    quotes = [
        {"symbol": symbol, "bid_price": bid} for symbol in bids for bid in bids[symbol]
    ]
    invalid_quotes = [{"symbol": None}, {"symbol": "INCOMPLETE", "ask_price": 0.0}]
    expected = []
    for symbol, prices in bids.items():
        spreads, rounds = [(100 - bid) / 100 for bid in prices], 0
        while True:
            mean, stddev = statistics.mean(spreads), statistics.pstdev(spreads)
            inliers = [
                value for value in spreads if abs(value - mean) <= 3.5 * stddev + 1e-15
            ]
            if len(inliers) == len(spreads):
                break
            spreads, rounds = inliers, rounds + 1
        expected.append(
            {
                "symbol": symbol,
                "kept": len(spreads),
                "removed": len(prices) - len(spreads),
                "rounds": rounds,
            }
            | {"mean_spread": mean, "stddev_spread": stddev}
            | {"min_spread": min(spreads), "max_spread": max(spreads)}
        )

    result = sigma_clip_spreads(quotes_table(spark, quotes + invalid_quotes))

    assert expected[0]["rounds"] >= 3
    assert_same_rows(result, expected)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(1).sample(range(100), 40)
    edges = [*itertools.pairwise(chain), (200, 201), (201, 200), (202, 201), (300, 300)]
    edges_df = table(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )

    actual = dict(
        collect_values(connected_components(edges_df), "node", "root", order="node")
    )

    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: root for node, (root, _) in components.items() if node != root
    }


@pytest.mark.parametrize("symbols_per_tile", [1000, 3])
def test_correlated_groups_match_brute_force_regardless_of_tile_size(
    spark, symbols_per_tile
):
    rng = np.random.default_rng(5)
    minutes = [*range(530, 620), *range(5000, 5040)]
    factors = rng.normal(0, 0.01, (4, len(minutes)))
    simulated_returns = {
        f"S{n}": factors[n % 3] + rng.normal(0, 0.006, len(minutes)) for n in range(12)
    }
    simulated_returns |= {
        "": factors[3],
        "É": factors[3] + factors[0],
        "INVERSE": -factors[1],
    }
    simulated_returns |= {
        "FLAT": 0 * factors[0],
        "FLAT2": 0 * factors[0],
        "BRIEF": factors[2][:25],
    }
    closes = {
        symbol: {
            t: close
            for t, close in zip(minutes, 50 * np.cumprod(1 + series))
            if rng.random() > 0.1
        }
        for symbol, series in simulated_returns.items()
    }
    closes["S0"][540] = -1.0
    returns = {
        symbol: {
            t: c / series[t - 1] - 1
            for t, c in series.items()
            if min(c, series.get(t - 1, 0)) > 0
        }
        for symbol, series in closes.items()
    }

    def is_correlated(left, right):
        pairs = [
            (x, returns[right][t])
            for t, x in returns[left].items()
            if t in returns[right]
        ]
        series = list(zip(*pairs))
        is_valid_sample = len(pairs) >= 30 and all(
            len(set(values)) > 1 for values in series
        )
        return is_valid_sample and statistics.correlation(*series) >= 0.7

    links = [
        pair for pair in itertools.combinations(returns, 2) if is_correlated(*pair)
    ]
    bars = [
        {"symbol": symbol, "timestamp": feed_time(t), "close_price": float(close)}
        for symbol, series in closes.items()
        for t, close in series.items()
    ]
    candles_df = build_minute_candles(
        bars_table(spark, [*bars, {"symbol": "NO_CHANGE"}])
    )

    result = find_correlated_groups(candles_df, symbols_per_tile=symbols_per_tile)

    assert 5 < len(links) < 25
    assert_same_rows(
        result,
        [
            {
                "symbol": symbol,
                "links": sum(symbol in link for link in links),
                "group_id": root,
                "group_size": size,
            }
            for symbol, (root, size) in reference_connected_components(
                returns, links
            ).items()
        ],
    )


def generate_market_data(days, last_day_flipped=False):
    """Generate bars, quotes and last-day ground truth, where P(up) falls as the prior minute's imbalance rises."""
    rng = random.Random(9)
    quotes = []
    bars = []
    ground_truth = []
    for day, minute, symbol in itertools.product(range(days), range(0, 400, 2), "ABC"):
        offset = day * 1440 + minute
        ask_size = rng.randint(1, 19)
        p_up = 1 / (1 + math.exp(2.5 * (ask_size - 10) / 10))
        went_up = (rng.random() < p_up) != (last_day_flipped and day == days - 1)
        base_quote = {"symbol": symbol, "ask_size": ask_size, "bid_size": 20 - ask_size}
        quotes.append(
            base_quote
            | {
                "timestamp": feed_time(offset - 0.5),
                "bid_price": rng.choice([99.0, None, 1e9]),
            }
        )
        # A quote from the same minute as the bar leaks the label, so the model must not use it.
        quotes.append(
            base_quote
            | {"timestamp": feed_time(offset), "ask_size": 1 if went_up else 999}
        )
        bars.append(
            {
                "symbol": symbol,
                "timestamp": feed_time(offset),
                "close_price": 11.0 if went_up else 9.0,
            }
        )
        if day == days - 1:
            ground_truth.append((went_up, p_up))
    return bars, quotes, ground_truth


def score(spark, bars, quotes):
    return next_move.score_last_day(
        build_minute_candles(bars_table(spark, bars)), quotes_table(spark, quotes)
    )


def test_next_move_has_near_optimal_log_loss_without_holdout_leakage(spark):
    def log_loss(predictions):
        return -statistics.mean(
            math.log(p_up if went_up else 1 - p_up) for went_up, p_up in predictions
        )

    bars, quotes, ground_truth = generate_market_data(days=4)

    scored_df = score(spark, bars, quotes)

    held_out = collect_values(scored_df, "went_up", "p_up", order="minute")
    assert len(held_out) == len(ground_truth) == 600
    assert log_loss(held_out) == pytest.approx(log_loss(ground_truth), abs=0.02)
    flipped_df = score(spark, *generate_market_data(days=4, last_day_flipped=True)[:2])
    assert_same_rows(flipped_df.drop("went_up"), scored_df.drop("went_up"))


def test_next_move_predicts_equal_probabilities_without_training_data(spark):
    assert set(
        collect_values(
            score(spark, *generate_market_data(days=1)[:2]), "p_up", order="minute"
        )
    ) == {0.5}


def test_liquidity_clustering_is_converged_ordered_and_deterministic(spark):
    rng = random.Random(2)
    quotes = [{"symbol": None}, {"symbol": "CROSSED", "bid_price": 101.0}]
    for i in range(120):
        quote = {"symbol": f"S{i}", "bid_price": 100 - 10 ** rng.uniform(-2, 1)}
        quotes += [quote] * int(2 ** rng.uniform(0, 6))

    tiers_df = liquidity.assign_liquidity_tiers(quotes_table(spark, quotes))

    rows = collect_rows(tiers_df)
    labels = np.array([row["cluster"] for row in rows])
    points = np.array(
        [[row[name] for name in liquidity.LIQUIDITY_FEATURES] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert len(rows) == 120 and set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() <= (points**2).sum() / 2
    assert_same_rows(
        liquidity.assign_liquidity_tiers(quotes_table(spark, quotes).repartition(5)),
        tiers_df,
    )


@pytest.mark.parametrize(
    ("bids", "expected"),
    [([], []), ([99.0, 99.0], [0, 0]), ([90.0, 99.0, 99.0, 95.0], [2, 0, 0, 1])],
)
def test_tier_count_is_limited_by_distinct_feature_vectors(spark, bids, expected):
    quotes_df = quotes_table(
        spark, [{"symbol": str(n), "bid_price": bid} for n, bid in enumerate(bids)]
    )

    assert (
        collect_values(
            liquidity.assign_liquidity_tiers(quotes_df), "cluster", order="symbol"
        )
        == expected
    )


def test_only_injected_bad_ticks_are_flagged_as_anomalies(spark):
    rng, normal_quotes = random.Random(4), []
    for symbol, base_price in (("CHEAP", 5.0), (None, 900.0)):
        for _ in range(300):
            bid = base_price * rng.gauss(1, 0.003)
            prices = {
                "bid_price": bid,
                "ask_price": bid * (1 + rng.uniform(4e-4, 8e-4)),
            }
            normal_quotes.append(
                {"symbol": symbol, "ask_size": rng.randint(1, 30)} | prices
            )
    base_quote = normal_quotes[0]
    injected = [
        (base_quote | {"bid_price": 900.0, "ask_price": 900.5}, "price"),
        (base_quote | {"bid_price": 5.02, "ask_price": 4.99}, "spread"),
        (base_quote | {"ask_size": 2**31 - 1}, "size"),
        (
            dict.fromkeys(["symbol", "ask_price", "bid_price", "ask_size", "bid_size"]),
            None,
        ),
    ]
    quotes_df = quotes_table(spark, normal_quotes + [quote for quote, _ in injected])

    scores_df = anomalies.score_quotes(quotes_df, anomalies.fit_baselines(quotes_df))

    assert collect_values(scores_df, "reason") == [None] * len(normal_quotes) + [
        reason for _, reason in injected
    ]
    assert all(
        0 <= value < math.inf for value in collect_values(scores_df, "anomaly_score")
    )


def test_template_mining_recovers_original_log_formats(spark):
    rng = random.Random(6)

    def generate_name():
        return "".join(rng.choices("abcdefghijk", k=7))

    generators = {
        "task <*> took <*> ms": lambda: f"task {rng.randrange(99)} took {rng.random() * 9:.2f} ms",
        "user <*> signed in from <*> today": lambda: f"user {generate_name()} signed in from {generate_name()} today",
        "copied <*> over to <*>": lambda: f"copied {rng.choice('ABCDE')} over to {rng.choice('VWXYZ')}",
        "progress: <json>": lambda: f'progress: {{\n "id": "{generate_name()}"\n}}',
        "cannot read <*>": lambda: "cannot read "
        + rng.randbytes(rng.choice([4, 9, 9000])).hex(" "),
        "cache is now on": lambda: "cache is now on",
        "cache is now off": lambda: "cache is now off",
    }
    sampled_templates = [rng.choice(list(generators)) for _ in range(1500)]
    entries = [
        f"2024-02-27 10:00:00,000 INFO  Job:1 - {generators[template]()}"
        for template in sampled_templates
    ]
    entries.append(
        "2024-02-28 10:00:00,000 INFO  Job:1 - disk is now full\na.DiskError: no room"
    )
    files_df = table(
        spark, LOG_FILE, [{"file": "job.log", "content": "\n".join(entries)}]
    )

    mined = {
        row["template"]: row
        for row in collect_rows(mine_templates(split_records(files_df)))
    }

    new_template = mined.pop("disk is now full")
    assert (
        new_template["is_new"],
        new_template["is_rare"],
        new_template["exception"],
    ) == (True, True, "a.DiskError")
    assert {template: row["records"] for template, row in mined.items()} == {
        template: sampled_templates.count(template) for template in generators
    }
    assert not any(row["is_new"] or row["is_rare"] for row in mined.values())


def test_templates_cover_every_record_in_edge_case_logs(
    spark, awkward, awkward_capture
):
    record_start_flags = defaultdict(list)
    for row in awkward["log_lines"]:
        record_start_flags[row["file"]].append(row["line"].startswith("2024"))

    mined = collect_rows(learning.log_template_mining(spark, awkward_capture))

    assert sum(row["records"] for row in mined) == sum(
        1 + sum(flags[1:]) for flags in record_start_flags.values()
    )
    assert len({row["template_id"] for row in mined}) == len(mined)
