"""Queries that fit models or run iterative algorithms on captured data."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import (
    anomalies,
    clipping,
    comovement,
    liquidity,
    next_move,
    templates,
)
from marketlens.operators.candles import build_minute_candles
from marketlens.operators.log_records import assemble_records
from marketlens.sources.captures import load


def spread_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical spread after removing outliers by sigma clipping."""
    return clipping.sigma_clip_spreads(load(spark, data_dir, "quote_ticks"))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked, directly or transitively, by correlated price moves."""
    return comovement.find_correlated_groups(
        build_minute_candles(load(spark, data_dir, "minute_bars"))
    )


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last day's bars with the probability of closing up, using a model trained on earlier days."""
    candles = build_minute_candles(load(spark, data_dir, "minute_bars"))
    return next_move.score_last_day(candles, load(spark, data_dir, "quote_ticks"))


def symbol_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity tiers by typical spread and quote activity."""
    return liquidity.assign_liquidity_tiers(load(spark, data_dir, "quote_ticks"))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log message templates with their record counts, flagging rare and new templates."""
    return templates.mine_templates(
        assemble_records(load(spark, data_dir, "log_lines"))
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote for anomalous prices, spread and sizes against its symbol's baseline."""
    quotes = load(spark, data_dir, "quote_ticks")
    return anomalies.score_quotes(quotes, anomalies.fit_baselines(quotes))
