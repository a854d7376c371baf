import numpy as np
import pytest

from marketlens.llm import queries, queries_sql, top_k
from tests.llm.support import (
    assert_matches_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def test_sample_vectors_match_sql(spark, sample_capture):
    result_df = queries.nearest_vectors(spark, sample_capture)

    assert_matches_sql(
        result_df, queries_sql.NEAREST_VECTORS, sample_capture, "embeddings"
    )


@pytest.mark.parametrize(
    ("largest", "filled"), [(2, 1.0), (300, 1.0), (300, 0.1), (2**27, 1.0)]
)
def test_pruning_retains_all_scores_above_threshold(largest, filled):
    rng = np.random.default_rng(0)
    query_vectors, vectors = (
        rng.integers(-largest, largest, (n, 24)) * (rng.random((n, 24)) < filled)
        for n in (40, 500)
    )
    scores = query_vectors @ vectors.T
    thresholds = np.sort(scores, axis=1)[np.arange(40), rng.integers(0, 500, 40)]

    actual = sorted(zip(*top_k.max_score_search(query_vectors, vectors, thresholds)))

    assert actual == [
        (q, n, scores[q, n]) for q, n in zip(*np.nonzero(scores > thresholds[:, None]))
    ]


def test_scores_match_inner_products_for_empty_short_and_long_posting_lists(
    monkeypatch,
):
    monkeypatch.setattr(top_k, "_VISITS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    density = np.tile([0, 0.01, 0.03, 1], 50)
    query_vectors, vectors = (
        rng.integers(-300, 300, (n, 200)) * (rng.random((n, 200)) < density)
        for n in (80, 500)
    )

    assert (
        top_k.score_posting_lists(query_vectors, vectors, np.float64)
        == query_vectors @ vectors.T
    ).all()
    assert not top_k.score_posting_lists(0 * query_vectors, vectors, np.int64).any()


def test_many_shards_with_ties_and_negative_scores_match_brute_force(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (600, 4))
    matrix[::3], matrix[50] = matrix[0], 0
    rows = [(n, vector) for n, vector in enumerate(matrix.astype(float).tolist())]
    vectors_df = top_k.quantize_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA)), scale=1
    )

    result_df = top_k.search(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        k=7,
        shard_rows=150,
        block_queries=5,
    )

    def find_top_k(query_id):
        return sorted(
            (-score, n)
            for n, score in enumerate((matrix @ matrix[query_id]).tolist())
            if n != query_id
        )[:7]

    assert collect_sorted_tuples(result_df) == [
        (q, r, n, -s)
        for q in range(0, 600, 50)
        for r, (s, n) in enumerate(find_top_k(q), 1)
    ]


def test_query_block_larger_than_batch_size_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(
        -50, 50, (2 * top_k.QUERIES_AT_ONCE + 100, 6)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )

    # Use one shard per core so that all queries fall into a single block.
    result_df = top_k.search(
        vectors_df,
        vectors_df,
        k=2,
        shard_rows=len(matrix) // spark.sparkContext.defaultParallelism,
    )

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -(2**62))
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :2].tolist()
    assert collect_sorted_tuples(result_df) == [
        (q, r, n, scores[q, n])
        for q, ids in enumerate(top_ids)
        for r, n in enumerate(ids, 1)
    ]


def test_search_includes_finite_vectors_of_any_magnitude_or_dimension(spark):
    values = [1.0, 3e6, 2.0, 1e30, 2e30, -1e30, -2e30, 3e6]
    rows = [(n, [value, 0.0]) for n, value in enumerate(values)] + [(8, [0.5] * 50_000)]
    vectors_df = top_k.quantize_embeddings(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )

    actual = collect_sorted_tuples(
        top_k.search(vectors_df, vectors_df.filter("vec_id IN (0, 5)"), shard_rows=4)
    )

    expected_ranking = [
        (4, None),
        (3, None),
        (1, 3 * 10**6 << 20),
        (7, 3 * 10**6 << 20),
        (2, 2**21),
        (8, 2**19),
    ]
    assert [row[2:] for row in actual[:8]] == [*expected_ranking, (5, None), (6, None)]
    assert [row[2] for row in actual[8:]] == [6, 8, 0, 2, 1, 7, 3, 4]


def test_search_skips_invalid_vectors_and_returns_all_neighbors_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [-1.0]),
        (2, []),
        (3, [0.0, 0.0, 9.0]),
        (3, [0.5, 2.0]),
        (3, [0.5, 2.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [float("inf")]),
        (None, [1.0]),
    ]
    vectors_df = top_k.quantize_embeddings(
        spark.createDataFrame(valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    )

    result_df = top_k.search(vectors_df, vectors_df.filter("vec_id IN (0, 4, 5, 6)"))

    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 1024 * 512 - 2048),
        (0, 2, 2, 0),
        (0, 3, 1, -1024 * 1024),
    ]
    assert (
        top_k.search(vectors_df.limit(0), vectors_df).collect()
        == top_k.search(vectors_df, vectors_df.limit(0)).collect()
        == []
    )
