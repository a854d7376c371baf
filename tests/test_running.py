"""Compare block-wise running aggregates with reference loops, using tiny blocks so every row is near a boundary."""

from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import running
from tests.support import collect_rows, table, collect_values

FIELDS = {"seq": "bigint", "key": "string", "value": "bigint"}
NAMES = ["count", "sum", "least", "most", "most_before", "previous"]
ORDERS = st.integers(-40, 40) | st.integers(-(2**63) + 1, 2**63 - 1)
CONTENTS = st.tuples(
    st.sampled_from(["hot", "hot", "", None]), st.none() | st.integers(-9, 9)
)


def figures(partition_by):
    value = F.col("value")
    aggregates = [
        running.running_count(),
        running.running_sum(value),
        running.running_min(value),
        running.running_max(value),
        running.preceding_max(value),
        running.previous(value),
    ]
    return running.RunningAggregator(
        partition_by, "seq", dict(zip(NAMES, aggregates)), block_bits=(2, 2)
    )


def reference_running_aggregates(rows, partition_by):
    history_by_key, results = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row["seq"]):
        history = history_by_key[tuple(row[name] for name in partition_by)]
        preceding = [value for value in history if value is not None]
        history.append(row["value"])
        values = [value for value in history if value is not None]
        aggregates = [
            agg_func(values) if values else None for agg_func in (sum, min, max)
        ]
        results.append(
            (
                len(history),
                *aggregates,
                max(preceding, default=None),
                (preceding or [None])[-1],
            )
        )
    return results


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(ORDERS, CONTENTS, min_size=30),
    st.sampled_from([[], ["key"]]),
    ORDERS,
)
def test_two_batches_with_carried_state_match_reference(
    spark, data_by_seq, partition_by, split_seq
):
    rows = [
        {"seq": seq, "key": key, "value": value}
        for seq, (key, value) in data_by_seq.items()
    ]
    first_df = table(spark, FIELDS, [row for row in rows if row["seq"] < split_seq])
    second_df = table(spark, FIELDS, [row for row in rows if row["seq"] >= split_seq])

    aggregator = figures(partition_by)
    result_df = aggregator.attach(first_df).unionByName(
        aggregator.attach(second_df, aggregator.closing(first_df))
    )

    assert collect_values(result_df, *NAMES) == reference_running_aggregates(
        rows, partition_by
    )


@pytest.mark.parametrize("block_bits", [None, (2, 2)], ids=["quantiles", "bits"])
def test_incremental_batches_with_state_from_summaries_match_reference(
    spark, block_bits
):
    rows = [
        {"seq": n**3, "key": ["hot", "hot", None][n % 3], "value": n % 7 or None}
        for n in range(-30, 30)
    ]
    aggregator = replace(figures(["key"]), block_bits=block_bits)
    state_df = None
    actual = []

    for batch in (rows[:25], [], rows[25:26], rows[26:]):
        with aggregator.advance(table(spark, FIELDS, batch), state_df) as (
            result_df,
            next_state_df,
        ):
            actual += collect_values(result_df, *NAMES)
            state_df = spark.createDataFrame(
                next_state_df.collect(), next_state_df.schema
            )

    assert actual == reference_running_aggregates(rows, ["key"])


def test_runs_span_blocks_and_include_terminating_row(spark):
    flags = "1111110011011111"
    df = table(
        spark,
        {"seq": "bigint", "flag": "boolean"},
        [{"seq": seq, "flag": flag == "1"} for seq, flag in enumerate(flags)],
    )

    runs = defaultdict(list)
    for run, seq in collect_values(
        running.with_runs(df, [], "seq", "flag", (1, 1)), "run", "seq"
    ):
        runs[run].append(seq)

    assert list(runs.values()) == [
        [0, 1, 2, 3, 4, 5, 6],
        [8, 9, 10],
        [11, 12, 13, 14, 15],
    ]


def test_trailing_windows_span_block_boundaries(spark):
    rows = [
        {"seq": seq, "key": key, "value": seq}
        for seq in range(-9, 30)
        if seq % 5
        for key in "ab"
    ]

    def add_total(df, window):
        return df.withColumn("total", F.sum("value").over(window.rangeBetween(-3, 0)))

    result_df = running.with_trailing_window(
        table(spark, FIELDS, rows), ["key"], "seq", 3, add_total, 4
    )

    actual = collect_rows(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["total"] == sum(
            seq
            for seq in range(row["seq"] - 3, row["seq"] + 1)
            if seq >= -9 and seq % 5
        )
