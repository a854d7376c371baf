"""Detect incidents: time intervals with degraded quote quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import MINUTE, period_start, add_micros
from marketlens.functions.market import dqi
from marketlens.operators.quotes import quality


def find_incidents(
    quotes: DataFrame, threshold_percent: float = 10, margin_minutes: int = 1
) -> DataFrame:
    """Return one row per incident, with ``incident_start``, ``incident_end`` and metrics for its bad minutes.

    Quotes are bucketed by arrival minute. A minute is bad if more than ``threshold_percent`` of its quotes are
    incomplete. Bad minutes are padded by the margin on both sides, and adjacent or overlapping intervals are merged.
    """
    margin = margin_minutes * MINUTE
    minute_quality = quality(
        quotes, [period_start("received_at", MINUTE).alias("minute")]
    )
    bad_minutes = minute_quality.filter(
        F.col("missing_quotes") * 100 > F.col("total_quotes") * threshold_percent
    )
    # An unpartitioned window is safe here: there is at most one row per calendar minute.
    minute_window = Window.orderBy("minute")
    is_new_incident = F.col("minute") > add_micros(
        F.lag("minute").over(minute_window), MINUTE + 2 * margin
    )
    numbered = bad_minutes.withColumn("opens", is_new_incident).withColumn(
        "incident", F.count_if("opens").over(minute_window)
    )
    incidents = numbered.groupBy("incident").agg(
        add_micros(F.min("minute"), -margin).alias("incident_start"),
        add_micros(F.max("minute"), MINUTE + margin).alias("incident_end"),
        F.count("*").alias("bad_minutes"),
        F.sum("total_quotes").alias("total_quotes"),
        F.sum("missing_quotes").alias("missing_quotes"),
    )
    return incidents.drop("incident").withColumn("dqi", dqi())
