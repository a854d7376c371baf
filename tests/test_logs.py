"""Test log parsing and analytics. All log text is synthetic, and some is deliberately malformed."""

import json
from datetime import datetime

import pytest

from marketlens.operators import log_analytics, log_records, progress
from marketlens.schemas import LOG_FILE, LOG_LINE
from marketlens.sources.log_folder import LogFolder
from tests.support import assert_same_rows, collect_rows, table, collect_values

LOG_TIMESTAMP = "2024-02-27 14:30:00,250"
PROGRESS_PREFIX = f"{LOG_TIMESTAMP} INFO  Runner:57 - Streaming query made progress: "


def make_log_file_df(spark, text):
    return table(spark, LOG_FILE, [{"file": "job.log", "content": text}])


def parse_log_entries(spark, *entries):
    return log_records.split_records(make_log_file_df(spark, "\n".join(entries)))


def test_split_lines_handles_mixed_line_endings_and_trailing_newline(spark):
    lines_df = log_records.split_lines(make_log_file_df(spark, "a\r\n\rb \x0b\n\n"))

    assert collect_values(lines_df, "line", order="line_no") == ["a", "", "b \x0b", ""]


def test_markers_determine_record_kind_regardless_of_log_level(spark):
    cases = {
        "before any header, ERROR": "error",
        f"{LOG_TIMESTAMP} ERROR Task:1 - failed\n\tat a.b\n\n2023-01-01 stray": "error",
        f"{LOG_TIMESTAMP} WARN  Task:1 - retry after\nERROR": "error",
        f"{LOG_TIMESTAMP} INFO  Task:1 - WARNING": "warn",
        f"{LOG_TIMESTAMP} FATAL Task:1 - error": "other",
        PROGRESS_PREFIX + '{"note": "ERROR"}': "progress",
    }

    actual = collect_values(
        parse_log_entries(spark, *cases), "record", "kind", order="first_line"
    )

    assert actual == list(cases.items())


@pytest.mark.parametrize("block_bits", [0, 1, 3])
def test_records_are_reassembled_across_block_boundaries(spark, awkward, block_bits):
    files_df = table(spark, LOG_FILE, awkward["log_files"])

    assembled_df = log_records.assemble_records(
        log_records.split_lines(files_df), block_bits=block_bits
    )

    assert_same_rows(
        assembled_df.drop("line_count"), log_records.split_records(files_df)
    )


def test_record_prefix_is_matched_literally(spark):
    files_df = make_log_file_df(spark, "[.] one\nx.] more\n[.] two")

    for records_df in (
        log_records.split_records(files_df, "[.]"),
        log_records.assemble_records(log_records.split_lines(files_df), "[.]"),
    ):
        assert sorted(collect_values(records_df, "first_line", order="first_line")) == [
            1,
            3,
        ]


def test_parses_header_fields(spark):
    time = datetime(2024, 2, 27, 14, 30, 0, 250_000)
    cases = {
        f"{LOG_TIMESTAMP} WARN  a.B:12 - x - y \nmore": (
            True,
            time,
            "WARN",
            "a.B",
            12,
            "x - y ",
        ),
        f"{LOG_TIMESTAMP} DEBUG Ω:? - ": (True, time, "DEBUG", "Ω", None, ""),
        "2024-02-30 14:30:00,250 INFO  B:1 - x": (True, None, "INFO", "B", 1, "x"),
        f"{LOG_TIMESTAMP} info  B:1 - x": (False, None, None, None, None, None),
    }
    columns = ("has_header", "log_time", "level", "logger", "code_line", "message")

    parsed_df = log_records.with_headers(parse_log_entries(spark, *cases))

    assert collect_values(parsed_df, *columns, order="first_line") == list(
        cases.values()
    )


def test_malformed_reports_are_dropped_and_missing_values_are_null(spark):
    offsets = {
        "startOffset": None,
        "endOffset": {"symbol_topic": {"0": 9}},
        "latestOffset": 4,
    }
    source = offsets | {
        "metrics": {"maxOffsetsBehindLatest": "3", "minOffsetsBehindLatest": "NaN"}
    }
    report = json.dumps({"sources": [source, {"description": "second"}]})
    entries = ["withheld", report[:-3], report + " trailing }", '{"sources": []}', "{}"]

    metrics_df = progress.source_metrics(
        progress.parse_reports(
            parse_log_entries(spark, *(PROGRESS_PREFIX + entry for entry in entries))
        )
    )

    non_null_fields = [
        {
            name: value
            for name, value in row.items()
            if value is not None and name != "file"
        }
        for row in sorted(collect_rows(metrics_df), key=lambda row: row["first_line"])
    ]
    assert non_null_fields == [
        {"first_line": 3, "endOffset": 9, "maxOffsetsBehindLatest": 3.0},
        {"first_line": 4},
        {"first_line": 5},
    ]


def test_source_metrics_supports_multiple_sources_and_custom_topic(spark):
    sources = [{"endOffset": {"a": {"0": 1}}}, {"endOffset": {"b.c": {"2": 5}}}]
    reports_df = progress.parse_reports(
        parse_log_entries(spark, PROGRESS_PREFIX + json.dumps({"sources": sources}))
    )

    metrics_df = progress.source_metrics(reports_df, "b.c", "2", every_source=True)

    assert collect_values(metrics_df, "endOffset", order="source_pos") == [None, 5]


def test_parses_real_spark_progress_report(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    writer = (
        spark.readStream.schema("id bigint").parquet(str(tmp_path / "in")).writeStream
    )
    query = (
        writer.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "c"))
    )
    query.awaitTermination()

    reports_df = progress.parse_reports(
        parse_log_entries(spark, PROGRESS_PREFIX + query.lastProgress.prettyJson)
    )

    [batch] = collect_rows(progress.batch_metrics(reports_df))
    assert batch["numInputRows"] == 5
    assert (
        batch["duration_triggerExecution"]
        == query.lastProgress.durationMs["triggerExecution"]
    )
    assert collect_rows(progress.source_metrics(reports_df))[0][
        "description"
    ].startswith("FileStreamSource")


def test_p95_uses_nearest_rank(spark):
    sizes = (1, 19, 20, 21, 60, 100)
    entries = [
        PROGRESS_PREFIX
        + json.dumps({"id": str(size), "durationMs": {"triggerExecution": ms}})
        for size in sizes
        for ms in range(1, size + 1)
    ]

    health_df = log_analytics.query_health(parse_log_entries(spark, *entries))

    assert collect_values(health_df, "p95_ms", order="reports") == [
        1,
        19,
        19,
        20,
        57,
        95,
    ]


def test_duration_model_with_zero_slope_has_null_capacity(spark):
    points = [(1, 7), (2, 100), (4, 100), (5, 7), (3, 11), (3, 3)]
    entries = [
        PROGRESS_PREFIX
        + json.dumps(
            {
                "id": "q",
                "numInputRows": row_count,
                "durationMs": {"triggerExecution": ms},
            }
        )
        for row_count, ms in points
    ]

    [model] = collect_rows(
        log_analytics.fit_duration_model(parse_log_entries(spark, *entries))
    )

    assert (model["ms_per_row"], model["capacity_rows_per_second"]) == (0.0, None)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = {
        "a b/é+1%.log": "\n" * 300 + "last",
        "other.log": "".join(f"line {n}\r\n" for n in range(400)),
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = table(
        spark,
        LOG_LINE,
        [
            {"file": name, "line_no": line_no, "line": line}
            for name, text in texts.items()
            for line_no, line in enumerate(text.splitlines(), 1)
        ],
    )
    folder = LogFolder(str(tmp_path))

    assert_same_rows(log_records.split_lines(folder.read(spark)), expected)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128")
    try:
        assert_same_rows(folder.read_lines(spark), expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
