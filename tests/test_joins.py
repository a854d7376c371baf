import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import joins
from marketlens.session import with_defaults
from tests.support import MARKET_OPEN, assert_same_rows, table, collect_values

EVENT_FIELDS = {
    "seq": "bigint",
    "key": "string",
    "at": "timestamp",
    "until": "timestamp",
    "value": "double",
}
ONE_MINUTE = timedelta(minutes=1)


def generate_events(seed, count):
    """Generate events mostly within a microsecond of a minute boundary, so ties and edge cases are common."""
    rng, rows = random.Random(seed), []
    for seq in range(count):
        offset = rng.choice([0, 0, 0, 1, -1, 30_000_000, rng.randrange(60_000_000)])
        start = MARKET_OPEN + timedelta(
            minutes=rng.choice([*range(6), 10**6]), microseconds=offset
        )
        end = start + timedelta(seconds=rng.choice([-5, 0, 60, 10**8]))
        value = rng.choice([1e15, *(rng.random() for _ in range(60))])
        rows.append(
            {
                "seq": seq,
                "key": rng.choice("aaab" + str(seed)),
                "at": start,
                "until": end,
                "value": value,
            }
        )
    return rows


PROBES = generate_events(1, 120)
POINTS = generate_events(2, 200)


def get_points_matching_key(probe):
    return [point for point in POINTS if point["key"] == probe["key"]]


@pytest.fixture
def sides(spark):
    return table(spark, EVENT_FIELDS, PROBES).drop("value"), table(
        spark, EVENT_FIELDS, POINTS
    )


def test_asof_join_matches_brute_force_search(sides):
    result = joins.join_asof(*sides, ["key"], "at", "at")

    def find_latest_prior_seq(probe):
        earlier = [
            (point["at"], point["seq"])
            for point in get_points_matching_key(probe)
            if point["at"] < probe["at"]
        ]
        return max(earlier, default=(None, None))[1]

    actual = collect_values(
        result.select("seq", F.col("latest.seq").alias("found")), "found"
    )
    assert actual == [find_latest_prior_seq(probe) for probe in PROBES]


def test_sum_over_next_minute_keeps_precision_with_outliers_outside_window(sides):
    result = joins.sum_over_next_minute(
        *sides, ["key"], "at", "at", {"total": F.col("value")}
    )

    def compute_expected_total(probe):
        end = probe["at"] + ONE_MINUTE
        values = [
            point["value"]
            for point in get_points_matching_key(probe)
            if probe["at"] <= point["at"] < end
        ]
        return pytest.approx(sum(values), rel=1e-12) if values else None

    assert collect_values(result, "total") == [
        compute_expected_total(probe) for probe in PROBES
    ]


def test_count_between_is_inclusive_and_zero_for_reversed_ranges(sides):
    conditions = {"small": F.col("value") < 0.5}

    result = joins.count_between(*sides, ["key"], ("at", "until"), "at", conditions)

    assert collect_values(result, "small") == [
        sum(
            probe["at"] <= point["at"] <= probe["until"] and point["value"] < 0.5
            for point in get_points_matching_key(probe)
        )
        for probe in PROBES
    ]


def test_asof_join_distributes_skewed_probes_across_partitions(spark):
    skewed_df = table(
        spark, EVENT_FIELDS, [PROBES[0] | {"seq": seq} for seq in range(2000)]
    ).drop("value")
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    with with_defaults(spark, no_aqe_or_broadcast):
        result = joins.join_asof(
            skewed_df, table(spark, EVENT_FIELDS, POINTS), ["key"], "at", "at"
        )
        partition_sizes = Counter(
            collect_values(result.withColumn("task", F.spark_partition_id()), "task")
        )

    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted_and_matches_plain_join(spark, how):
    events_df = table(spark, EVENT_FIELDS, PROBES + [{"seq": -1}])
    lookup_df = table(
        spark, {"key": "string", "label": "string"}, [{"key": "a", "label": "x"}, {}]
    )

    salted_df = joins.join_lookup(events_df, lookup_df, ["key"], how, broadcast_bytes=0)

    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(salted_df, events_df.join(lookup_df, ["key"], how))
