"""Tests for physical plan and session properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.operators import bars as bar_operators
from marketlens.operators.log_records import assemble_records
from marketlens.operators.payloads import decode_bars
from marketlens.operators.quotes import running_quality
from marketlens.plans import bars, feed, logs, quotes
from marketlens.plans.catalog import all_queries
from marketlens.sources.captures import load

TABLE_MODULES = {module.__name__ for module in (bars, feed, logs, quotes)}
TABLE_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in TABLE_MODULES
}


@pytest.fixture
def plan_of(spark):
    with session.with_defaults(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda df: df._jdf.queryExecution().executedPlan().toString()


def test_table_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward_capture, plan_of
):
    for name, query in TABLE_QUERIES.items():
        plan = plan_of(query(spark, awkward_capture))
        assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan), name


def test_validation_filter_is_pushed_down_and_columns_are_pruned(
    spark, awkward_capture, plan_of
):
    assert "Not(EqualTo(volume,0.0))" in plan_of(
        bars.symbol_vwap(spark, awkward_capture)
    )
    schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(bars.distinct_symbols(spark, awkward_capture))
    )
    assert schemas == ["struct<symbol:string>"] * 2


def test_multi_column_filter_does_not_reparse_payloads(spark, awkward_capture, plan_of):
    valid_df = bar_operators.valid_bars(
        decode_bars(load(spark, awkward_capture, "bar_topic"))
    )

    assert plan_of(valid_df).count("from_json(") == 1


def test_log_assembly_scans_once_and_reuses_block_shuffle(
    spark, awkward_capture, plan_of
):
    records_df = assemble_records(load(spark, awkward_capture, "log_lines"))

    records_df.collect()

    final_plan = plan_of(records_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)


def test_running_aggregates_scan_once_for_summaries_and_once_for_rows(
    spark, awkward_capture, plan_of
):
    running_df = quotes.running_dqi_by_symbol(spark, awkward_capture)

    running_df.collect()

    assert plan_of(running_df).partition("== Initial Plan ==")[0].count("FileScan") == 2


@pytest.mark.parametrize("query", [bars.close_ema, logs.log_records])
def test_running_aggregates_do_not_recompute_expensive_inputs(
    spark, awkward_capture, plan_of, query
):
    assert "FileScan" not in plan_of(query(spark, awkward_capture))


def test_top_movers_are_limited_before_the_shuffle(spark, awkward_capture, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(bars.daily_top_movers(spark, awkward_capture)),
    )


@pytest.mark.parametrize(
    "seq", ["id", "id * 10000", "id * 100000000000", "id * id * id + sign(id) * 1e17"]
)
@pytest.mark.parametrize("by", [[], ["symbol"]])
def test_single_symbol_running_dqi_avoids_partition_skew_for_any_seq_spacing(
    spark, by, seq
):
    skewed_df = spark.range(40_000).select(
        F.expr(seq).cast("bigint").alias("seq"),
        *(F.lit("x").alias(name) for name in ("symbol", "timestamp")),
        *(
            F.lit(1).alias(f"{side}_{field}")
            for side in ("ask", "bid")
            for field in ("price", "size")
        ),
    )
    with session.with_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_df = running_quality(skewed_df, by).withColumn(
            "task", F.spark_partition_id()
        )
        partition_shares = (
            running_df.groupBy("task").agg(F.count("dqi") / 40_000).collect()
        )
    assert max(share for _, share in partition_shares) < 0.4


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        session.get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_cluster_session({}))
