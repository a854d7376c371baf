"""Predict whether a bar will close up from the previous minute's quotes."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import MINUTE, period_start, add_micros, to_utc_date
from marketlens.functions.market import bid_ask_spread, order_imbalance
from marketlens.operators.quotes import parse_event_time
from marketlens.session import materialize

FEATURES = ("imbalance", "log_spread")
# Clamp spreads between 0 and this many basis points so that a bad tick cannot dominate the fit.
MAX_SPREAD_BPS = 1_000
_MAX_LOG_ODDS = 15


@dataclass(frozen=True)
class NextMoveModel:
    """A logistic model over ``FEATURES``."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def p_up(self) -> Column:
        """Return the probability that an example's bar closes up, strictly between 0 and 1."""
        terms = (F.col(name) * weight for name, weight in zip(FEATURES, self.weights))
        log_odds = sum(terms, F.lit(self.intercept))
        clamped_log_odds = F.least(
            F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clamped_log_odds))


def build_examples(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Label candles that closed up or down and join features from the previous minute's two-sided quotes."""
    spread_bps = F.least(
        F.greatest(bid_ask_spread() * 10_000, F.lit(0)), F.lit(MAX_SPREAD_BPS)
    )
    features = (
        parse_event_time(
            quotes.filter((F.col("ask_size") > 0) & (F.col("bid_size") > 0))
        )
        .groupBy(
            "symbol",
            add_micros(period_start("event_time", MINUTE), MINUTE).alias("minute"),
        )
        .agg(
            F.round(F.avg(order_imbalance()), 9).alias("imbalance"),
            F.round(F.avg(F.log1p(spread_bps)), 9).alias("log_spread"),
        )
    )
    close_price = F.col("close_price")
    open_price = F.col("open_price")
    labels = candles.filter(close_price != open_price).select(
        "symbol", "minute", (close_price > open_price).alias("went_up")
    )
    return labels.join(features, ["symbol", "minute"])


def fit(train_df: DataFrame) -> NextMoveModel:
    """Fit a logistic regression with light L2 regularization.

    Falls back to the smoothed base rate if either class is absent. Fitted coefficients are rounded
    to six decimals so that they do not depend on row order.
    """
    up_count, down_count = train_df.agg(
        F.count_if("went_up"), F.count_if(~F.col("went_up"))
    ).first()
    if not up_count or not down_count:
        return NextMoveModel(math.log((up_count + 1) / (down_count + 1)))
    vectors = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / (up_count + down_count), tol=1e-9).fit(
        vectors
    )
    weights = tuple(round(float(weight), 6) for weight in model.coefficients)
    return NextMoveModel(round(model.intercept, 6), weights)


def score_last_day(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Predict ``p_up`` for the last UTC day with examples, training on all earlier days."""
    examples = materialize(
        build_examples(candles, quotes).withColumn("day", to_utc_date("minute"))
    )
    last_day = F.lit(examples.agg(F.max("day")).first()[0]).cast("date")
    model = fit(examples.filter(F.col("day") < last_day))
    holdout_df = examples.filter(F.col("day") == last_day)
    return holdout_df.select("symbol", "minute", "went_up", model.p_up().alias("p_up"))
