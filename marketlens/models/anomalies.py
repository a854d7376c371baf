"""Per-symbol anomaly scoring for quotes.

Baselines are fitted per symbol and UTC day because prices drift. They use medians and deciles,
which are robust to bad ticks. Values are quantized to a fine grid so that their counts can be
partially aggregated before the shuffle and the baselines are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import to_utc_date
from marketlens.functions.market import bid_ask_spread
from marketlens.operators.joins import join_lookup

# Maps each feature group to its features and their minimum deviation. The minimum prevents
# ordinary ticks from being flagged in a nearly constant series.
FEATURE_GROUPS = {
    "price": (("bid_price", "ask_price"), 0.002),
    "spread": (("spread",), 0.25),
    "size": (("bid_size", "ask_size"), 0.5),
}
# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_GRID_STEPS_PER_FLOOR = 10
_GROUP_KEYS = ["_symbol", "_unnamed", "_day"]


def fit_baselines(quotes: DataFrame) -> DataFrame:
    """Compute each feature's median and robust deviation per symbol and day, on a log-like scale."""
    decile_aggs, baseline_cols = [], []
    for features, min_deviation in FEATURE_GROUPS.values():
        step = min_deviation / _GRID_STEPS_PER_FLOOR
        for name in features:
            decile_aggs.append(
                F.percentile(
                    F.rint(_log_like_scale(name) / step), [0.1, 0.5, 0.9]
                ).alias(name)
            )
            p10, median, p90 = (F.get(name, index) * step for index in range(3))
            deviation = F.greatest(
                (p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(min_deviation)
            )
            baseline_cols += [
                median.alias(f"usual_{name}"),
                deviation.alias(f"deviation_{name}"),
            ]
    return (
        _with_group_keys(quotes)
        .groupBy(*_GROUP_KEYS)
        .agg(*decile_aggs)
        .select(*_GROUP_KEYS, *baseline_cols)
    )


def score_quotes(
    quotes: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each quote by its largest absolute robust z-score, per feature group and overall.

    A group with only null values scores 0, since the DQI covers missing values. For quotes that
    reach ``threshold``, ``reason`` names the highest-scoring group.
    """

    def abs_z_score(name: str) -> Column:
        return F.abs(_log_like_scale(name) - F.col(f"usual_{name}")) / F.col(
            f"deviation_{name}"
        )

    scores = {
        f"{group}_score": F.greatest(*map(abs_z_score, features), F.lit(0.0))
        for group, (features, _) in FEATURE_GROUPS.items()
    }
    score = F.col("anomaly_score")
    top_group = F.coalesce(
        *(F.when(F.col(f"{group}_score") == score, group) for group in FEATURE_GROUPS)
    )
    return (
        join_lookup(_with_group_keys(quotes), baselines, _GROUP_KEYS, "left")
        .select("seq", "symbol", *(value.alias(name) for name, value in scores.items()))
        .withColumn("anomaly_score", F.greatest(*scores))
        .withColumns(
            {
                "is_anomaly": score >= threshold,
                "reason": F.when(score >= threshold, top_group),
            }
        )
    )


def _log_like_scale(name: str) -> Column:
    """Apply an asinh transform, which approximates a log but is defined for zero and negative values."""
    value = bid_ask_spread() if name == "spread" else F.col(name)
    return F.asinh(value if name.endswith("_size") else value * 10_000)


def _with_group_keys(quotes: DataFrame) -> DataFrame:
    keys = [
        F.coalesce("symbol", F.lit("")),
        F.col("symbol").isNull(),
        to_utc_date("received_at"),
    ]
    return quotes.withColumns(dict(zip(_GROUP_KEYS, keys)))
