"""Watchlist subscriptions and feed coverage of the subscribed symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.columns import union_all
from marketlens.operators.joins import join_lookup
from marketlens.operators.running import RunningAggregator, running_sum
from marketlens.schemas import BARS, KINDS, QUOTES
from marketlens.session import materialize


def requests(watchlists: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode watchlists into rows of ``list_id``, ``kind``, ``symbol`` and ``extra_cols``, keeping duplicates."""
    per_kind_dfs = (
        watchlists.select(
            "list_id",
            *extra_cols,
            F.lit(kind.name).alias("kind"),
            F.explode(f"{kind.name}_symbols").alias("symbol"),
        )
        for kind in KINDS
    )
    return union_all(per_kind_dfs).filter(F.col("symbol").isNotNull())


def filter_subscribed(messages: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter routed messages to subscribed (kind, symbol) pairs, for batch or streaming input."""
    subscriptions_df = requests(watchlists).select("kind", "symbol").distinct()
    return join_lookup(
        messages, subscriptions_df, ["kind", "symbol"], "left_semi", ("seq", "pos")
    )


def build_subscription_periods(changes: DataFrame) -> DataFrame:
    """Build validity intervals ``[from_seq, until_seq)`` per watchlist, kind and symbol.

    A null ``until_seq`` means the interval is open-ended. Each change is a full snapshot of its list,
    effective from ``from_seq``, so an empty change ends all of that list's subscriptions. Changes to
    the same list at the same ``seq`` are merged by taking the union of their symbols.
    """
    subscriptions_df = requests(changes, "from_seq").distinct()
    next_change_seq = F.lead("from_seq").over(
        Window.partitionBy("list_id").orderBy("from_seq")
    )
    versions_df = (
        changes.select("list_id", "from_seq")
        .distinct()
        .withColumn("until_seq", next_change_seq)
    )
    return subscriptions_df.join(versions_df, ["list_id", "from_seq"])


def with_list_counts(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``lists``, the number of watchlists subscribed to a routed message's kind and symbol at its ``seq``.

    To avoid a range join, each period emits +1 at its start and -1 at its end, at ``seq - 0.5`` so that
    they sort before messages with the same ``seq``. A running sum per kind and symbol gives the count.
    """
    key_cols = ["kind", "symbol"]
    boundaries_df = periods.select(
        *key_cols, F.expr("stack(2, from_seq, 1, until_seq, -1) AS (seq, lists)")
    ).dropna()
    deltas_df = boundaries_df.groupBy(*key_cols, F.expr("seq - 0.5").alias("_at")).agg(
        F.sum("lists").alias("lists")
    )
    timeline_df = union_all(
        [
            messages.withColumns({"_at": F.expr("seq + 0.0"), "lists": F.lit(0)}),
            deltas_df,
        ]
    )
    counts_df = RunningAggregator(
        key_cols, "_at", {"lists": running_sum(F.col("lists"))}
    ).attach(materialize(timeline_df))
    return counts_df.filter(F.col("seq").isNotNull()).drop("_at")


def coverage(watchlists: DataFrame, quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Classify each (kind, symbol) pair as ``live``, ``silent`` or ``unsubscribed``."""
    message_dfs = [
        df.filter(F.col("symbol").isNotNull()).select(
            F.lit(kind.name).alias("kind"), "symbol", "received_at"
        )
        for kind, df in ((QUOTES, quotes), (BARS, bars))
    ]
    status = (
        F.when(F.col("messages") == 0, "silent")
        .when(F.col("lists") == 0, "unsubscribed")
        .otherwise("live")
    )
    return (
        union_all([requests(watchlists).distinct(), *message_dfs])
        .groupBy("kind", "symbol")
        .agg(
            F.count("list_id").alias("lists"),
            F.count("received_at").alias("messages"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("status", status)
    )
