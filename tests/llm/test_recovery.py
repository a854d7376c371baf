"""Check that results can be recomputed from shared storage and lineage alone after executor loss."""

import pytest

from marketlens.llm import (
    clustering,
    exact_dedup,
    jaccard_join,
    licenses,
    queries,
    top_k,
)
from tests.llm.support import documents, generate_text


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks. In local mode, the only executor has the ID "driver"."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def nearest_lengths(docs):
    vectors_df = top_k.quantize_embeddings(
        docs.selectExpr("doc_id AS vec_id", "array(length(text) / 100) AS embedding")
    )
    return top_k.search(vectors_df, vectors_df, k=3)


def clustered_lengths(docs):
    vectors_df = docs.selectExpr(
        "doc_id AS vec_id", "array(length(text) / 100, doc_id / 100) AS embedding"
    )
    return clustering.cluster(vectors_df, dimensions=2, rounds=3).report()


def filed_licenses(docs):
    return licenses.scan_licenses(
        docs.selectExpr("doc_id", "concat(source, '/', doc_id) AS path", "text")
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.find_copies,
        jaccard_join.similarity_classes,
        queries.training_sequences,
        nearest_lengths,
        filed_licenses,
        clustered_lengths,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, operator):
    texts = [generate_text(n % 20, 80) + " more" * (n % 3) for n in range(70)]
    result_df = operator(documents(spark, texts).repartition(3))
    expected = sorted(result_df.collect())

    simulate_executor_loss(spark)

    assert expected and sorted(result_df.collect()) == expected


def test_simulated_executor_loss_forces_shuffle_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    shuffled_df = (
        spark.range(10, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition(2)
    )
    for _ in range(2):
        shuffled_df.collect()
    assert call_count.value == 1

    simulate_executor_loss(spark)

    assert len(shuffled_df.collect()) == 10 and call_count.value == 2
