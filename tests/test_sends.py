"""Tests that a batch published to a folder topic is named after its extent, without being read back."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlens.sources import files
from marketlens.sources.backlog import Extent
from marketlens.sources.topics import FolderTopic, publish_routed


def messages(spark, rows):
    """Build a DataFrame of synthetic messages from (seq, payload, timestamp in microseconds, kind) tuples."""
    df = spark.createDataFrame(rows, "seq bigint, value string, at bigint, kind string")
    return df.withColumns(
        {
            "value": F.col("value").cast("binary"),
            "received_at": F.timestamp_micros("at"),
        }
    )


def names(topic_dir):
    return [batch_dir.name for batch_dir in topic_dir.glob("*/messages*")]


def test_publish_writes_in_seq_order_without_reading_back(spark, tmp_path, monkeypatch):
    read_paths, read_folders = [], files.read_folders

    def read_folders_spy(session, paths, *args, **kwargs):
        read_paths.extend(paths)
        return read_folders(session, paths, *args, **kwargs)

    monkeypatch.setattr(files, "read_folders", read_folders_spy)

    FolderTopic(str(tmp_path)).publish(
        messages(spark, [(n, "{}", 10 * n, "a") for n in (7, 3, 5)]).coalesce(1)
    )

    assert not read_paths and names(tmp_path) == [Extent(3, 3, 7, 30, 70).folder_name()]
    assert [
        pq.read_table(file)["seq"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ] == [[3, 5, 7]]


def test_per_topic_extent_counts_duplicates_and_nulls(spark, tmp_path):
    rows = [
        (1, "{}", 10, "a"),
        (1, "{}", 10, "a"),
        (None, None, 30, "a"),
        (8, "", None, "b"),
        (9, "{}", 5, None),
    ]
    topics = {kind: FolderTopic(f"{tmp_path}/{kind}", kind) for kind in "abc"}

    publish_routed(messages(spark, rows).repartition(3), "kind", topics)

    assert names(tmp_path / "a") == [Extent(3, 1, 1, 10, 30).folder_name()]
    assert names(tmp_path / "b") == [Extent(1, 8, 8, -(2**63), 2**63 - 1).folder_name()]
    assert names(tmp_path / "c") == []
    assert [topic.read(spark).count() for topic in topics.values()] == [3, 1, 0]


def test_publish_writes_nothing_for_empty_input(spark, tmp_path):
    df = messages(spark, [(1, "{}", 10, "a")])

    for empty_df in (
        df.limit(0),
        df.filter("seq > 1"),
        df.filter("seq > 1").repartition(2, "seq"),
    ):
        FolderTopic(str(tmp_path)).publish(empty_df)

    assert list(tmp_path.iterdir()) == []
