"""Analytics on stored quotes: latency, liquidity over time and market anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import (
    MINUTE,
    floor_to_multiple,
    period_start,
    to_utc_date,
)
from marketlens.functions.market import (
    bid_ask_spread,
    dqi,
    is_complete_quote,
    order_imbalance,
)
from marketlens.operators.columns import compute_subtotals, summed_count
from marketlens.operators.quotes import (
    get_complete_quotes,
    if_complete,
    named,
    quality_counts,
    parse_event_time,
)
from marketlens.operators.running import (
    RunningAggregator,
    running_count,
    preceding_max,
    running_max,
    with_runs,
)


def summarize_lateness(quotes: DataFrame) -> DataFrame:
    """Summarize arrival delay and lateness relative to the maximum prior event time, per symbol."""
    event_time_us = F.unix_micros("event_time")
    aggregator = RunningAggregator(
        ["symbol"], "seq", {"newest": preceding_max(event_time_us)}
    )
    delay_us = F.unix_micros("received_at") - event_time_us
    lateness_us = F.greatest(F.col("newest") - event_time_us, F.lit(0))
    return (
        aggregator.attach(parse_event_time(quotes))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.min(delay_us).alias("min_delay_us"),
            F.max(delay_us).alias("max_delay_us"),
            F.avg(delay_us).alias("mean_delay_us"),
            F.count_if(lateness_us > 0).alias("out_of_order"),
            F.max(lateness_us).alias("max_behind_us"),
        )
    )


def minute_summary(quotes: DataFrame) -> DataFrame:
    """Compute DQI, spread, imbalance and closing bid and ask per symbol and event-time minute."""
    spread = if_complete(bid_ask_spread())
    closing_quote = F.max_by(
        F.struct(
            F.col("bid_price").alias("last_bid"), F.col("ask_price").alias("last_ask")
        ),
        if_complete(F.struct("event_time", "seq")),
    )
    return (
        parse_event_time(quotes)
        .groupBy("symbol", period_start("event_time", MINUTE).alias("minute"))
        .agg(
            *quality_counts(),
            F.avg(spread).alias("mean_spread"),
            F.min(spread).alias("min_spread"),
            F.max(spread).alias("max_spread"),
            F.avg(if_complete(order_imbalance())).alias("mean_imbalance"),
            closing_quote.alias("closing"),
        )
        .select(
            "symbol",
            "minute",
            "total_quotes",
            "missing_quotes",
            dqi().alias("dqi"),
            "mean_spread",
            "min_spread",
            "max_spread",
            "mean_imbalance",
            "closing.*",
        )
    )


def time_weighted_measures(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted average spread and imbalance per symbol and UTC day.

    Quotes with the same event time are deduplicated to the last arrival, since the others have zero
    duration. Results are then aggregated by minute and rolled up by day, so no window partition
    holds more than a minute of quotes.
    """
    measures = {"spread": "bid_ask_spread", "imbalance": "order_imbalance"}
    deduplicated_df = (
        parse_event_time(get_complete_quotes(quotes))
        .groupBy("symbol", F.unix_micros("event_time").alias("first_at"))
        .agg(
            F.count("*").alias("quotes"),
            *(
                F.max_by(source_col, "seq").alias(name)
                for name, source_col in measures.items()
            ),
        )
        .withColumns(
            {"last_at": F.col("first_at")}
            | {f"{name}_area": F.lit(0.0) for name in measures}
        )
    )

    def merge_intervals(
        intervals_df: DataFrame, period_name: str, period: Column
    ) -> DataFrame:
        window = Window.partitionBy("symbol", period_name).orderBy("first_at")
        gap_us = F.coalesce(
            F.lead("first_at").over(window) - F.col("last_at"), F.lit(0)
        )
        return (
            intervals_df.withColumn(period_name, period)
            .withColumn("pause", gap_us)
            .groupBy("symbol", period_name)
            .agg(
                F.sum("quotes").alias("quotes"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *(F.max_by(name, "last_at").alias(name) for name in measures),
                *(
                    F.sum(F.col(f"{name}_area") + F.col(name) * F.col("pause")).alias(
                        f"{name}_area"
                    )
                    for name in measures
                ),
            )
        )

    minute_df = merge_intervals(
        deduplicated_df, "minute", floor_to_multiple(F.col("first_at"), MINUTE)
    )
    daily_df = merge_intervals(
        minute_df, "day", to_utc_date(F.timestamp_micros("first_at"))
    )
    covered_us = F.col("last_at") - F.col("first_at")
    return daily_df.select(
        "symbol",
        "day",
        "quotes",
        covered_us.alias("covered_us"),
        *(
            F.try_divide(f"{name}_area", covered_us).alias(f"weighted_{name}")
            for name in measures
        ),
    )


def find_crossed_episodes(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive crossed quotes (bid above ask) per symbol, in arrival order."""
    is_crossed = F.col("crossed")
    priced_df = (
        named(quotes)
        .filter((F.col("bid_price") > 0) & (F.col("ask_price") > 0))
        .withColumns(
            {
                "crossed": F.col("bid_price") > F.col("ask_price"),
                "spread": bid_ask_spread(),
            }
        )
    )
    crossed_seq = F.when(is_crossed, F.col("seq"))
    return (
        with_runs(priced_df, ["symbol"], "seq", "crossed")
        .groupBy("symbol", "run")
        .agg(
            F.min(crossed_seq).alias("first_seq"),
            F.max(crossed_seq).alias("last_seq"),
            F.count(crossed_seq).alias("quotes"),
            F.min(F.when(is_crossed, F.col("spread"))).alias("min_spread"),
            F.min_by("received_at", "seq").alias("started_at"),
            F.max(F.when(~is_crossed, F.col("received_at"))).alias("ended_at"),
        )
        .drop("run")
    )


def exchange_quality(quotes: DataFrame) -> DataFrame:
    """Compute DQI, spread and crossed quote counts by exchange pair, ask exchange, bid exchange and overall."""
    ask_col = "ask_exchange_code"
    bid_col = "bid_exchange_code"
    is_crossed = is_complete_quote() & (F.col("bid_price") > F.col("ask_price"))
    pairs_df = quotes.groupBy(ask_col, bid_col).agg(
        *quality_counts(),
        F.count_if(is_crossed).alias("crossed_quotes"),
        F.sum(if_complete(bid_ask_spread())).alias("spread_sum"),
    )
    totals_df = compute_subtotals(
        pairs_df,
        "scope",
        {"pair": [ask_col, bid_col], "ask": [ask_col], "bid": [bid_col], "all": []},
        *map(summed_count, ("total_quotes", "missing_quotes", "crossed_quotes")),
        F.sum("spread_sum").alias("spread_sum"),
    )
    complete_count = F.col("total_quotes") - F.col("missing_quotes")
    return totals_df.select(
        "scope",
        ask_col,
        bid_col,
        "total_quotes",
        "missing_quotes",
        dqi().alias("dqi"),
        "crossed_quotes",
        F.try_divide("spread_sum", complete_count).alias("mean_spread"),
    )


def downsample_spread(quotes: DataFrame, buckets: int = 200) -> DataFrame:
    """Downsample each symbol's spread series to the first, last, minimum and maximum point per bucket.

    These four points determine how a line chart ``buckets`` pixels wide renders (M4; Jugel et al., 2014).
    """
    points_df = get_complete_quotes(named(quotes)).select(
        "seq", "symbol", "timestamp", "bid_ask_spread"
    )
    # Propagate each symbol's row count as initial state to avoid a join on a skewed key.
    counts_df = points_df.groupBy("symbol").agg(F.count("*").alias("length"))
    aggregates = {
        "position": running_count(),
        "length": running_max(F.lit(None).cast("bigint")),
    }
    numbered_df = (
        RunningAggregator(["symbol"], "seq", aggregates)
        .attach(points_df, carried=counts_df)
        .withColumn("position", F.col("position") - 1)
    )
    bucket = F.call_function("div", F.col("position") * buckets, F.col("length")).cast(
        "int"
    )
    point = F.struct("seq", "position", "timestamp", "bid_ask_spread")
    spread = F.col("bid_ask_spread")
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(spread, "seq")),
        F.min_by(point, F.struct(-spread, "seq")),
    )
    return (
        numbered_df.groupBy("symbol", bucket.alias("bucket"))
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("symbol", "bucket", F.inline("kept"))
        .select("seq", "symbol", "position", "bucket", "timestamp", "bid_ask_spread")
    )
