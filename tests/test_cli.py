from datetime import timedelta

import pytest

from marketlens import cli
from marketlens.operators import payloads
from marketlens.plans import bars_sql, jobs_sql, live_sql, operations_sql
from marketlens.plans.catalog import all_queries
from marketlens.schemas import BAR
from marketlens.sources.archive import bar_archive
from marketlens.sources.captures import table_path
from marketlens.sources.topics import FolderTopic
from marketlens.streaming import aggregates
from marketlens.streaming.boards import BarBoard
from marketlens.streaming.logs import LogMonitor
from marketlens.streaming.metrics import ProgressRecorder
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bars_table,
    run_sql,
    collect_values,
)


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split(), spark)


def test_bar_pipeline_runs_end_to_end_from_frames_to_board(
    spark, run, awkward_capture, tmp_path
):
    frames_path = table_path(awkward_capture, "feed_frames")
    out = tmp_path

    run(
        f"ingest --frames {frames_path} --quote-topic {out}/q --bar-topic {out}/b --checkpoint {out}/1 --once"
    )
    run(
        f"bars --source {out}/b --archive {out}/archive --topic {out}/shown --checkpoint {out}/2 --once"
    )
    run(f"bar-board --source {out}/shown --output {out}/board --once")
    run(f"compact bar --archive {out}/archive")
    run(f"backfill bar --source {out}/b --archive {out}/archive --gaps-only")

    archive_counts_df = (
        bar_archive(f"{out}/archive").read(spark).groupBy("symbol").count()
    )
    state_df = (
        BarBoard(spark, f"{out}/board")
        .symbols()
        .join(archive_counts_df.toDF("symbol", "archived_bars"), "symbol")
    )
    assert_same_rows(state_df, run_sql(jobs_sql.FEED_TO_BAR_BOARD, awkward_capture))


def test_log_monitor_emits_last_record_of_growing_log(spark, run, tmp_path):
    # Synthetic log that ends in a stack trace.
    (tmp_path / "job.log").write_text("2024 INFO up\n2024 ERROR down\n\tat a.b\n")

    run(f"log-monitor --logs {tmp_path} --growing *.log --output {tmp_path}/out --once")

    errors_df = LogMonitor(spark, f"{tmp_path}/out").errors.read()
    assert_same_rows(
        errors_df,
        [{"file": "job.log", "first_line": 2, "record": "2024 ERROR down\n\tat a.b"}],
    )


def test_log_archive_and_alert_dispatch_register_named_tables(spark, run, tmp_path):
    # Synthetic log rotated in the middle of its only record.
    (tmp_path / "job.log.1").write_text("2024-02-27 14:30:00,000 ERROR Job:1 - down\n")
    (tmp_path / "job.log").write_text("\tat a.b\n")

    run(
        f"log-archive --logs {tmp_path} --output {tmp_path}/1 --name kept --progress {tmp_path}/3 --once --ended"
    )
    run(
        f"alert-dispatch --logs {tmp_path} --output {tmp_path}/2 --digests-name sent --once --ended"
    )

    assert spark.sql(
        "SELECT line_count FROM kept JOIN sent ON record = text"
    ).collect() == [(2,)]
    assert ProgressRecorder(spark, f"{tmp_path}/3").batches().select(
        "numInputRows"
    ).collect() == [(2,)]


def test_replay_by_range_and_backfill_by_day_with_export(spark, run, tmp_path, capsys):
    overrides = [
        {"received_at": MARKET_OPEN + timedelta(days=offset)} for offset in range(4)
    ]
    FolderTopic(f"{tmp_path}/raw").publish(
        payloads.encode(bars_table(spark, overrides), BAR)
    )

    run(
        f"replay bar --source {tmp_path}/raw --output {tmp_path}/1 --name seen --seq 0 1 --time 2024-02-29 2024-03-01"
    )
    run(
        f"backfill bar --source {tmp_path}/raw --archive {tmp_path}/bars --day 2024-02-28"
    )
    run(
        f"export --quote-archive {tmp_path}/none --bar-archive {tmp_path}/bars --output {tmp_path}/2 --bar-name plain"
    )

    assert collect_values(spark.table("seen"), "seq") == [0, 2] and collect_values(
        spark.table("plain"), "seq"
    ) == [1]
    assert capsys.readouterr().out == "bar 2024-02-28: 1 rows, 0 before\n"


def test_aggregate_command_materializes_vwap_from_topic(
    spark, run, awkward_capture, tmp_path
):
    run(
        f"aggregate vwap --source {table_path(awkward_capture, 'bar_topic')} --output {tmp_path} --once"
    )

    vwap_df = aggregates.symbol_vwap().read(spark, str(tmp_path))
    assert_same_rows(vwap_df, run_sql(live_sql.STREAM_VWAP, awkward_capture))


def test_bar_quote_join_registers_named_table(spark, run, awkward_capture, tmp_path):
    bars_path, quotes_path = (
        table_path(awkward_capture, name) for name in ("bar_topic", "quote_topic")
    )

    run(
        f"bar-quote-join --bar-topic {bars_path} --quote-topic {quotes_path} --output {tmp_path} --name joined --once"
    )

    assert_same_rows(
        spark.table("joined"),
        run_sql(operations_sql.BAR_QUOTE_CATCHUP_JOB, awkward_capture),
    )
    with pytest.raises(ValueError, match="takes no name"):
        run(
            f"aggregate sliding-dqi --source {quotes_path} --output {tmp_path}/windows --name windows --once"
        )


def test_query_command_writes_result_to_parquet(spark, run, awkward_capture, tmp_path):
    run(f"query symbol_vwap --data {awkward_capture} --output {tmp_path}/vwap")

    output_df = spark.read.parquet(f"{tmp_path}/vwap")
    assert_same_rows(output_df, run_sql(bars_sql.SYMBOL_VWAP, awkward_capture))


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])

    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
