"""Test helpers for building small DataFrames, comparing results, and querying captures with DuckDB."""

import importlib
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.schemas import OHLCV, Fields, ddl
from marketlens.sources.captures import TABLE_SCHEMAS, table_path

MARKET_OPEN = datetime(2024, 2, 27, 14, 30, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    try:
        sql_module = importlib.import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(statement: str, capture_dir: str) -> list[dict]:
    """Run a DuckDB statement against a capture and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(capture_dir, name)).create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_values(df: DataFrame, *columns: str, order: str = "seq") -> list:
    """Collect the given columns sorted by ``order``, as tuples or as scalars for a single column."""
    rows = sorted(collect_rows(df), key=lambda row: row[order])
    selected = [tuple(row[name] for name in columns) for row in rows]
    return [values[0] for values in selected] if len(columns) == 1 else selected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert multiset equality. Doubles use a tolerance for summation order; other values must match exactly."""
    actual, expected = (
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    double_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in double_columns)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [(row[name] is None, row[name]) for name in columns]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in columns:
            assert _values_match(
                actual_row[name], expected_row[name]
            ), f"{name}: {actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def table(spark, fields: Fields, rows: list[dict]) -> DataFrame:
    """Build a multi-partition DataFrame from rows. Missing fields are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema), ddl(fields)
    ).repartition(3)


def quotes_table(spark, overrides: list[dict]) -> DataFrame:
    """Build quotes from defaults and per-row overrides, assigning ``seq`` in input order."""
    defaults = {
        "symbol": "A",
        "ask_price": 100.0,
        "bid_price": 99.0,
        "ask_size": 3,
        "bid_size": 1,
    }
    return _make_sequenced_table(spark, "quote_ticks", defaults, overrides)


def bars_table(spark, overrides: list[dict]) -> DataFrame:
    """Build bars from valid defaults and per-row overrides, assigning ``seq`` in input order."""
    return _make_sequenced_table(
        spark, "minute_bars", {"symbol": "A"} | dict.fromkeys(OHLCV, 10.0), overrides
    )


@contextmanager
def ruined(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that the block succeeds only if it does not read them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def feed_time(minutes: float) -> str:
    """Return the feed timestamp string for ``minutes`` after ``MARKET_OPEN``."""
    return f"{MARKET_OPEN + timedelta(minutes=minutes):%Y-%m-%dT%H:%M:%S.%fZ}"


def _make_sequenced_table(
    spark, table_name: str, defaults: dict, overrides: list[dict]
) -> DataFrame:
    defaults = defaults | {"timestamp": feed_time(0), "received_at": MARKET_OPEN}
    rows = [
        defaults | {"seq": seq} | override for seq, override in enumerate(overrides)
    ]
    return table(spark, TABLE_SCHEMAS[table_name], rows)
