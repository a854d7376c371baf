"""Check the model and approximation queries on the sample capture against exact results from DuckDB."""

import math
from collections import defaultdict

import numpy as np
import pytest

from marketlens.plans.catalog import all_queries
from marketlens.plans.shared_sql import CANDLES, STORED_QUOTES
from tests.support import assert_same_rows, collect_rows, run_sql

NAMED_QUOTES_CTE = f"WITH {STORED_QUOTES}, named AS (SELECT *, arrived::DATE AS day FROM quotes WHERE symbol IS NOT NULL)"


@pytest.fixture
def run(spark, sample_capture):
    return lambda name: collect_rows(all_queries()[name](spark, sample_capture))


@pytest.fixture
def exact(sample_capture):
    """Return a function that runs a DuckDB query and maps each row's leading columns to its last column."""

    def query_to_dict(statement):
        rows = [tuple(row.values()) for row in run_sql(statement, sample_capture)]
        return {row[:-1]: row[-1] for row in rows}

    return query_to_dict


def test_sigma_clipping_matches_reference_implementation(run, exact):
    expected = []
    for (symbol,), spreads in exact(
        f"{NAMED_QUOTES_CTE} SELECT symbol, list(bid_ask_spread) FROM named WHERE is_complete GROUP BY 1"
    ).items():
        inliers, rounds = np.array(spreads), 0
        while (
            np.ptp(inliers)
            and not (
                mask := abs(inliers - inliers.mean())
                <= 3.5 * inliers.std() * (1 + 1e-12)
            ).all()
        ):
            inliers, rounds = inliers[mask], rounds + 1
        stats = {
            "mean": inliers.mean(),
            "stddev": inliers.std(),
            "min": inliers.min(),
            "max": inliers.max(),
        }
        counts = {
            "symbol": symbol,
            "kept": len(inliers),
            "removed": len(spreads) - len(inliers),
            "rounds": rounds,
        }
        expected.append(
            counts | {f"{name}_spread": float(value) for name, value in stats.items()}
        )

    assert_same_rows(run("spread_outlier_clipping"), expected)


def test_comovement_links_match_pairwise_correlations(run, exact):
    neighbors = exact(f"""
        WITH {CANDLES},
        changes AS (
            SELECT symbol, now.minute, now.close_price / before.close_price - 1 AS change
            FROM candles now JOIN candles before USING (symbol)
            WHERE now.minute = before.minute + INTERVAL 1 MINUTE AND now.close_price > 0 AND before.close_price > 0),
        pairs AS (
            SELECT a.symbol, b.symbol AS other, count(*) AS minutes, corr(a.change, b.change) AS r
            FROM changes a JOIN changes b USING (minute) GROUP BY ALL)
        SELECT symbol, list(other) FILTER (other <> symbol AND minutes >= 30 AND r >= 0.7 AND isfinite(r))
        FROM pairs GROUP BY 1""")

    actual = {row["symbol"]: row for row in run("comoving_symbol_groups")}

    assert {(symbol,): row["links"] for symbol, row in actual.items()} == {
        k: len(v or []) for k, v in neighbors.items()
    }
    for (symbol,), others in neighbors.items():
        assert all(
            actual[other]["group_id"] == actual[symbol]["group_id"] <= symbol
            for other in others or []
        )


def test_liquidity_tiers_are_non_empty_converged_and_explain_half_the_variance(run):
    rows = run("symbol_liquidity_clusters")

    points = np.array([(row["log_spread"], row["log_quotes"]) for row in rows])
    points, tiers = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row["cluster"] for row in rows]
    )
    centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all() and (
        distances.argmin(axis=1) == tiers
    ).all()
    assert distances.min(axis=1).sum() <= (points**2).sum() / 2


def test_next_move_scores_one_holdout_day_with_correct_labels(run, exact):
    labels = exact(
        f"WITH {CANDLES} SELECT symbol, minute, close_price > open_price FROM candles"
    )

    rows = run("next_move_classifier")

    assert len({row["minute"].date() for row in rows}) == 1
    assert all(row["went_up"] == labels[row["symbol"], row["minute"]] for row in rows)
    assert (
        -np.mean(
            [
                math.log(row["p_up"] if row["went_up"] else 1 - row["p_up"])
                for row in rows
            ]
        )
        < math.log(2) + 0.02
    )


def test_every_quote_is_scored_and_price_outliers_are_flagged(run, exact):
    is_outlier = exact(f"""
        WITH {STORED_QUOTES}
        SELECT seq, coalesce(symbol IS NOT NULL AND count(*) OVER own > 50
            AND ask_price > 5 * median(ask_price) OVER own, false)
        FROM quotes WINDOW own AS (PARTITION BY symbol, arrived::DATE)""")

    flagged = {(row["seq"],): row["is_anomaly"] for row in run("quote_anomaly_scores")}

    assert flagged.keys() == is_outlier.keys() and sum(flagged.values()) < 0.1 * len(
        flagged
    )
    assert any(is_outlier.values()) and all(
        flagged[key] for key, outlier in is_outlier.items() if outlier
    )


def test_spread_quantiles_are_within_rank_tolerance(run, exact):
    spreads_sql = "SELECT symbol, day, list(bid_ask_spread) FROM named WHERE is_complete GROUP BY 1, 2"
    spreads = exact(f"{NAMED_QUOTES_CTE} {spreads_sql}")

    rows = run("spread_quantiles_approx")

    assert len(rows) == len(spreads)
    for row in rows:
        values = np.array(spreads[row["symbol"], row["day"]])
        for level, actual in (
            (0.5, row["p50"]),
            (0.95, row["p95"]),
            (0.99, row["p99"]),
        ):
            assert (
                actual in values
                and (values < actual).mean() - 0.005
                <= level
                <= (values <= actual).mean() + 0.005
            )


def test_active_symbol_estimates_are_within_five_percent(run, exact):
    counts = exact(
        f"""
        {NAMED_QUOTES_CTE}
        SELECT scope, CASE WHEN scope <> 'all' THEN date_trunc(if(scope = 'day', 'day', 'hour'), arrived) END,
            [count(*), count(DISTINCT symbol), count(DISTINCT (symbol, bid_price, ask_price))
                FILTER (bid_price + ask_price IS NOT NULL)]
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS scope FROM named) GROUP BY 1, 2"""
    )

    rows = run("active_symbols_approx")

    assert len(rows) == len(counts)
    for row in rows:
        quote_count, *distinct_counts = counts[row["scope"], row["period_start"]]
        assert row["quotes"] == quote_count
        assert [row["symbols"], row["price_levels"]] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_busiest_symbols_include_all_heavy_hitters_with_bounded_count_error(run, exact):
    counts = exact(
        f"{NAMED_QUOTES_CTE} SELECT day, symbol, count(*) FROM named GROUP BY 1, 2"
    )
    totals = defaultdict(int)
    for (day, _), count in counts.items():
        totals[day] += count

    estimates = {
        (row["day"], row["symbol"]): row["estimated_quotes"]
        for row in run("busiest_symbols_approx")
    }

    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.005 * totals[key[0]]
            and abs(estimate - counts[key]) <= 0.0025 * totals[key[0]]
        )
