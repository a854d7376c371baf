from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LONG = ".\n".join(generate_text(line, 9) for line in range(4_000))


def test_sample_documents_match_sql(spark, sample_capture):
    result_df = queries.exact_duplicates(spark, sample_capture)

    assert_matches_sql(
        result_df, queries_sql.EXACT_DUPLICATES, sample_capture, "documents"
    )


@pytest.mark.parametrize(
    "chunk_hash",
    [F.xxhash64, lambda chunk: F.length(chunk) % 2],
    ids=["usual", "colliding"],
)
def test_only_identical_texts_are_duplicates_despite_hash_collisions(spark, chunk_hash):
    texts = [
        None,
        "",
        "a",
        "A",
        "a ",
        "b",
        "a",
        LONG,
        LONG,
        LONG[:-1] + "!",
        LONG + LONG,
        "é",
        "é",
        "." * 3_000,
    ]
    edge_cases = [
        (None, "a"),
        (None, "only"),
        (2, "a"),
        (2, "another text under this id"),
    ]
    df = documents(spark, texts).union(
        spark.createDataFrame(
            [(*row, None, None) for row in edge_cases], DOCUMENT_SCHEMA
        )
    )
    distinct_rows = {
        (doc_id, text or "") for doc_id, text in [*enumerate(texts), *edge_cases]
    }

    actual = exact_dedup.find_copies(with_conflicting_columns(df), chunk_hash).collect()

    def build_expected_row(doc_id, text):
        ids = [other_id for other_id, other_text in distinct_rows if other_text == text]
        canonical_id = max(
            ids, key=lambda other_id: -1 if other_id is None else other_id
        )
        return (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            sha256(text.encode()).hexdigest(),
        )

    assert len(actual) == len(distinct_rows) and set(map(tuple, actual)) == {
        build_expected_row(*row) for row in distinct_rows
    }


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [LONG, "A new first sentence. " + LONG, "x" * 3_000_000]

    rows = collect_sorted_tuples(
        exact_dedup.split_into_chunks(documents(spark, texts)),
        "doc_id",
        "position",
        "chunk",
    )

    before, after, undelimited = (
        [chunk for doc_id, _, chunk in rows if doc_id == n] for n in range(3)
    )
    assert ["".join(chunks) for chunks in (before, after, undelimited)] == texts
    assert len(set(before) & set(after)) > 0.85 * len(before) > 100
    assert len(undelimited) > 1


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark):
    df = documents(spark, ["a", "a", None, "", "b"])
    df = with_conflicting_columns(
        df.union(df).union(documents(spark, ["once, under a repeated id"]))
    )

    deduped_df = exact_dedup.drop_exact_duplicates(df)

    assert deduped_df.columns == df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "row") == [
        (0, "once, under a repeated id", "extra"),
        (1, "a", "extra"),
        (3, "", "extra"),
        (4, "b", "extra"),
    ]
    assert exact_dedup.drop_exact_duplicates(df.limit(0)).collect() == []
    plan = (
        exact_dedup.build_chunk_manifests(
            spark.range(1).selectExpr("id doc_id", "'a' text")
        )
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_dedup_is_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "twice", "en", source) for source in ("web", "books", "news")]

    for input_rows in (rows, rows[::-1]):
        assert collect_sorted_tuples(
            exact_dedup.drop_exact_duplicates(
                spark.createDataFrame(input_rows, DOCUMENT_SCHEMA)
            )
        ) == [rows[1]]
