"""Lookup and temporal joins that scale linearly under key or timestamp skew.

The temporal joins avoid a range join between probes (left rows) and points (right rows). Both are
aggregated into one timeline per key, the result is computed once per distinct probe timestamp, and only
that result is joined back. Probes are salted because many may share a timestamp. A bitmask tracks the
salts used at each timestamp, and the result is replicated only for those, so replicas never outnumber
probes. Joins that would scan their probes more than twice materialize them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.clock import MINUTE, floor_to_multiple
from marketlens.operators.columns import union_all
from marketlens.operators.running import (
    MICROSECOND_BLOCK_BITS,
    RunningAggregator,
    previous,
    running_sum,
)
from marketlens.session import materialize

BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS = 32

_EVENT_TIME_COL = "_at"
_SALT_MASK_COL = "_asked"
_TIME_BUCKET_COL = "_cell"
_SALT_COL = "_salt"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("seq",),
    broadcast_bytes: int = BROADCAST_BYTES,
    is_stored: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with a flat schema and one row per join key.

    The lookup is materialized unless ``is_stored`` is set, and broadcast if its estimated size is within
    ``broadcast_bytes``. Otherwise a salted sort-merge join is used: the lookup is replicated per salt,
    and ``df`` is salted by a hash of ``spread_by``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A replicated lookup cannot serve a {how} join.")
    lookup = lookup if is_stored else materialize(lookup)
    if _size_in_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), list(on), how)
    salts = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    replicas = lookup.withColumn(_SALT_COL, F.explode(salts))
    salted = df.withColumn(_SALT_COL, F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS)))
    return salted.join(replicas.hint("merge"), [*on, _SALT_COL], how).drop(_SALT_COL)


def join_asof(
    probes: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    probe_time: str,
    point_time: str,
) -> DataFrame:
    """As-of join each probe to the latest point with the same key strictly before ``probe_time``.

    Ties are broken by the highest ``seq``. The match is returned in the struct column ``latest``, which
    is null if no earlier point exists. The lookback is unbounded. Timestamps and keys must not be null.
    """
    probes = materialize(probes)
    probe_micros = F.unix_micros(probe_time)
    markers = _probe_markers(probes, by, probe_micros)
    point = F.struct(*(name for name in points.columns if name not in by))
    candidates = _bucket_points(
        points.withColumn("latest", point), markers, by, point_time
    ).select(*by, _EVENT_TIME_COL, "latest", F.struct(point_time, "seq").alias("_rank"))
    timeline = _build_timeline(
        [candidates, markers], by, F.max_by("latest", "_rank").alias("latest")
    )
    aggregator = RunningAggregator(
        by,
        _EVENT_TIME_COL,
        {"latest": previous(F.col("latest"))},
        MICROSECOND_BLOCK_BITS,
    )
    return _join_timeline(
        _add_salt(probes), aggregator.attach(materialize(timeline)), by, probe_micros
    ).drop(_SALT_COL)


def sum_over_next_minute(
    probes: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    probe_time: str,
    point_time: str,
    sums: dict[str, Column],
) -> DataFrame:
    """For each probe, sum over the points in ``[probe_time, probe_time + 1 minute)``.

    Each interval is a suffix of one clock minute plus a prefix of the next. Both are summed directly
    rather than by subtracting running totals, so outliers outside the interval cannot cause precision loss.
    """
    probes = materialize(probes)
    probe_micros = F.unix_micros(probe_time)
    starts = _probe_markers(probes, by, probe_micros)
    ends = probes.select(
        *by,
        (probe_micros + MINUTE).alias(_EVENT_TIME_COL),
        F.lit(True).alias("_ends_span"),
    )
    point_values = (
        _bucket_points(points, union_all([starts, ends]), by, point_time)
        .withColumns(sums)
        .select(*by, _EVENT_TIME_COL, *sums)
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    timeline = _build_timeline(
        [point_values, starts, ends],
        by,
        *sum_exprs,
        F.max("_ends_span").alias("_ends_span"),
    )

    minute_window = Window.partitionBy(
        *by, floor_to_multiple(F.col(_EVENT_TIME_COL), MINUTE)
    )
    suffix_window = minute_window.orderBy(F.desc(_EVENT_TIME_COL)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = minute_window.orderBy(_EVENT_TIME_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_partial_sums(
        condition: Column, span_start: Column, window: WindowSpec
    ) -> Column:
        window_sums = (F.sum(name).over(window).alias(name) for name in sums)
        return F.when(
            condition,
            F.struct(span_start.alias(_EVENT_TIME_COL), _SALT_MASK_COL, *window_sums),
        )

    partial_sums = F.array(
        build_partial_sums(
            F.col(_SALT_MASK_COL).isNotNull(), F.col(_EVENT_TIME_COL), suffix_window
        ),
        build_partial_sums(
            F.col("_ends_span"), F.col(_EVENT_TIME_COL) - MINUTE, prefix_window
        ),
    )
    spans = timeline.select(*by, partial_sums.alias("_halves")).select(
        *by, F.inline(F.array_compact("_halves"))
    )
    return _join_timeline(
        _add_salt(probes), _build_timeline([spans], by, *sum_exprs), by, probe_micros
    ).drop(_SALT_COL)


def count_between(
    probes: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    span: tuple[str, str],
    point_time: str,
    conditions: dict[str, Column],
) -> DataFrame:
    """For each probe, count the points within its inclusive ``span`` that match each named condition.

    Spans may have any length and may overlap. Each count is the running count at the end of the span
    minus the running count just before its start.
    """
    bounds = {"_before": F.unix_micros(span[0]) - 1, "_until": F.unix_micros(span[1])}
    point_flags = points.withColumns(conditions).select(
        *by, F.unix_micros(point_time).alias(_EVENT_TIME_COL), *conditions
    )
    markers = _probe_markers(probes, by, F.explode(F.array(*bounds.values())))
    timeline = _build_timeline(
        [point_flags, markers],
        by,
        *(F.count_if(name).alias(name) for name in conditions),
    )
    aggregates = {name: running_sum(F.col(name)) for name in conditions}
    running_counts = RunningAggregator(
        by, _EVENT_TIME_COL, aggregates, MICROSECOND_BLOCK_BITS
    ).attach(timeline)

    joined = _add_salt(probes)
    for bound_name, bound_micros in bounds.items():
        joined = _join_timeline(
            joined,
            running_counts.select(
                *by,
                _EVENT_TIME_COL,
                _SALT_MASK_COL,
                F.struct(*conditions).alias(bound_name),
            ),
            by,
            bound_micros,
        )
    span_counts = {
        name: F.greatest(F.col("_until")[name] - F.col("_before")[name], F.lit(0))
        for name in conditions
    }
    return joined.withColumns(span_counts).drop(_SALT_COL, *bounds)


def _add_salt(probes: DataFrame) -> DataFrame:
    return probes.withColumn(
        _SALT_COL, F.pmod(F.hash(*probes.columns), F.lit(SALT_BUCKETS))
    )


def _probe_markers(
    probes: DataFrame, by: Sequence[str], probe_micros: Column
) -> DataFrame:
    """Build timeline marker rows containing each probe's key, timestamp and salt bit."""
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(_SALT_COL))
    return _add_salt(probes).select(
        *by, probe_micros.alias(_EVENT_TIME_COL), salt_bit.alias(_SALT_MASK_COL)
    )


def _build_timeline(
    dfs: list[DataFrame], by: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*by, _EVENT_TIME_COL)
        .agg(F.bit_or(_SALT_MASK_COL).alias(_SALT_MASK_COL), *aggregates)
    )


def _join_timeline(
    salted_probes: DataFrame,
    timeline: DataFrame,
    by: Sequence[str],
    probe_micros: Column,
) -> DataFrame:
    """Left join salted probes to the timeline's value columns on key, timestamp and salt."""
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)),
        lambda salt: F.getbit(_SALT_MASK_COL, salt) == 1,
    )
    salted_timeline = (
        timeline.filter(F.col(_SALT_MASK_COL).isNotNull())
        .withColumn(_SALT_COL, F.explode(salts))
        .drop(_SALT_MASK_COL)
    )
    return (
        salted_probes.withColumn(_EVENT_TIME_COL, probe_micros)
        .join(salted_timeline, [*by, _EVENT_TIME_COL, _SALT_COL], "left")
        .drop(_EVENT_TIME_COL)
    )


def _bucket_points(
    points: DataFrame, probes: DataFrame, by: Sequence[str], point_time: str
) -> DataFrame:
    """Add each point's timeline timestamp, truncated to the minute unless a probe falls inside that minute.

    Probes are nearly always aligned to minute boundaries, so points can be pre-aggregated to one row
    per key and minute before the shuffle.
    """
    split_minutes = (
        probes.filter(F.pmod(_EVENT_TIME_COL, F.lit(MINUTE)) != 0)
        .select(
            *by,
            floor_to_multiple(F.col(_EVENT_TIME_COL), MINUTE).alias(_TIME_BUCKET_COL),
            F.lit(True).alias("_is_cut"),
        )
        .distinct()
    )
    bucketed = points.withColumn(
        _TIME_BUCKET_COL, floor_to_multiple(F.unix_micros(point_time), MINUTE)
    )
    flagged = join_lookup(bucketed, split_minutes, [*by, _TIME_BUCKET_COL], "left")
    timeline_micros = F.when(F.col("_is_cut"), F.unix_micros(point_time)).otherwise(
        F.col(_TIME_BUCKET_COL)
    )
    return flagged.withColumn(_EVENT_TIME_COL, timeline_micros).drop(
        _TIME_BUCKET_COL, "_is_cut"
    )


def _size_in_bytes(df: DataFrame) -> int:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = F.lit(16 * (len(df.columns) + 1)).cast("bigint")
    for name in string_cols:
        row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
