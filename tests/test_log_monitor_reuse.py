"""Test that the log monitor materializes each batch before concurrent reads, so executors do not recompute it."""

from marketlens.operators.log_records import assemble_records
from marketlens.operators.running import RunningAggregator
from marketlens.session import cached, side_by_side
from marketlens.sources.growing_logs import GrowingLogs
from marketlens.streaming import logs
from marketlens.streaming.job import ONCE
from tests.support import collect_values

# Synthetic log with a headerless first line, empty and duplicate lines, and a malformed progress report.
_LINES = [
    "WARN before any header",
    "2024-02-27 14:30:00 ERROR lost",
    "",
    "2024-02-27 14:30:00 ERROR lost",
    "",
    '2024-02-27 14:30:01 INFO Streaming query made progress: {"numInputRows": 7}',
    '2024-02-27 14:30:02 INFO Streaming query made progress: {"numInputRows": ',
    "2024-02-27 14:30:03 WARN newest",
]


def _is_cache_materialized(df) -> bool:
    entry = (
        df.sparkSession._jsparkSession.sharedState()
        .cacheManager()
        .lookupCachedData(df._jdf)
    )
    return (
        entry.get().cachedRepresentation().cacheBuilder().isCachedColumnBuffersLoaded()
    )


def test_lines_and_reports_are_materialized_before_reuse(spark, tmp_path, monkeypatch):
    cached_dfs = []
    cache_states = []
    original_attach = RunningAggregator.attach

    def spy_cached(df):
        cached_dfs.append(df)
        return cached(df)

    def spy_attach(aggregator, df, carried=None):
        cache_states.append(("lines", _is_cache_materialized(df)))
        return original_attach(aggregator, df, carried)

    def spy_side_by_side(session, *actions):
        cache_states.append(("reports", _is_cache_materialized(cached_dfs[-1])))
        return side_by_side(session, *actions)

    monkeypatch.setattr(logs, "cached", spy_cached)
    monkeypatch.setattr(logs, "side_by_side", spy_side_by_side)
    monkeypatch.setattr(RunningAggregator, "attach", spy_attach)
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "job.log").write_text("".join(f"{line}\n" for line in _LINES))
    (tmp_path / "logs" / "empty.log").touch()

    monitor = logs.LogMonitor(spark, f"{tmp_path}/out")
    monitor.start(GrowingLogs(f"{tmp_path}/logs"), ONCE).wait()

    assert set(cache_states) == {("lines", True), ("reports", True)}
    assert (
        collect_values(monitor.errors.read(), "record", order="first_line")
        == [f"{_LINES[1]}\n"] * 2
    )
    assert collect_values(
        monitor.warnings.read(), "first_line", order="first_line"
    ) == [1, 8]
    assert collect_values(
        monitor.batches.read(), "first_line", "numInputRows", order="first_line"
    ) == [(6, 7)]
    assert collect_values(monitor.sources.read(), "first_line", order="first_line") == [
        6
    ]


def test_record_assembly_reuses_line_numbers_and_shuffle(spark, tmp_path, monkeypatch):
    plans = []

    def spy_assemble_records(lines_df, prefix):
        records_df = assemble_records(lines_df, prefix)
        records_df.collect()
        plans.append(
            records_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return assemble_records(lines_df, prefix)

    monkeypatch.setattr(logs, "assemble_records", spy_assemble_records)
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "empty.log").touch()

    monitor = logs.LogMonitor(spark, f"{tmp_path}/out")
    for chunk in (_LINES[:4], _LINES[4:]):
        with open(tmp_path / "logs" / "job.log", "a") as log:
            log.writelines(f"{line}\n" for line in chunk)
        monitor.start(GrowingLogs(f"{tmp_path}/logs"), ONCE).wait()

    assert plans and all(
        "ReusedExchange" in plan and "taken" not in plan for plan in plans
    )
    assert (
        collect_values(monitor.errors.read(), "record", order="first_line")
        == [f"{_LINES[1]}\n"] * 2
    )
    assert collect_values(
        monitor.warnings.read(), "first_line", order="first_line"
    ) == [1, 8]
