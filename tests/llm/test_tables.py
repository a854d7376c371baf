"""Tests for the DataFrame helpers that avoid shuffling hot keys and wide rows."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marketlens.llm import tables
from tests.llm.support import collect_sorted_tuples

# A third of the rows share a single hot key.
SKEWED_KEYS = [0 if n % 3 == 0 else n % 50 for n in range(600)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(list(enumerate(SKEWED_KEYS)), "doc_id long, key long")


@pytest.mark.parametrize("hot_keys", [1, 10, 10_000])
def test_frequency_join_is_independent_of_hot_key_limit(rows, hot_keys):
    frequencies_df = (
        rows.groupBy("key").agg(F.count("*").alias("frequency")).filter("key != 7")
    )

    joined_df = tables.join_frequencies(rows, frequencies_df, "key", hot_keys)

    counts = Counter(SKEWED_KEYS)
    assert collect_sorted_tuples(joined_df, "doc_id", "frequency") == [
        (n, counts[key]) for n, key in enumerate(SKEWED_KEYS) if key != 7
    ]
    assert tables.join_frequencies(
        rows, frequencies_df.limit(0), "key", hot_keys
    ).isEmpty()


def test_adds_group_totals_to_each_row_without_window(rows, capsys):
    totals_df = tables.with_group_totals(
        rows, ["key"], "doc_id", size=(F.sum, F.lit(1)), first=(F.min, "doc_id")
    )

    expected = [
        (n, SKEWED_KEYS.count(key), SKEWED_KEYS.index(key))
        for n, key in enumerate(SKEWED_KEYS)
    ]
    assert collect_sorted_tuples(totals_df, "doc_id", "size", "first") == expected
    totals_df.explain()
    assert "Window" not in capsys.readouterr().out


def test_salted_join_matches_regular_join(spark, rows):
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")

    joined_df = tables.join_salted(rows, lookup_df, "key", "doc_id", "left")

    assert collect_sorted_tuples(joined_df, "doc_id", "value") == [
        (n, -key if key < 40 else None) for n, key in enumerate(SKEWED_KEYS)
    ]


def test_undersized_bitmap_has_no_false_negatives_and_still_filters_rows(
    rows, monkeypatch
):
    monkeypatch.setattr(tables, "BITMAP_WORDS", 2)

    candidates_df = tables.with_bitmap_membership(
        rows, rows.filter("doc_id < 100").select("doc_id")
    ).filter("maybe_listed")

    assert (
        set(range(100))
        < {doc_id for (doc_id,) in collect_sorted_tuples(candidates_df, "doc_id")}
        < set(range(600))
    )


def test_successive_tables_retains_only_latest_table_on_disk(spark, rows):
    with tables.successive_tables(spark, "stages") as materialize:
        latest_df = materialize(materialize(rows).filter("key = 0"))
        staging_dir = Path(urlparse(latest_df.inputFiles()[0]).path).parents[1]

        assert (
            latest_df.count() == SKEWED_KEYS.count(0)
            and len(list(staging_dir.iterdir())) == 1
        )
    assert not staging_dir.exists()
