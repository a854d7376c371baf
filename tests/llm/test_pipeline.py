"""End-to-end pipeline tests, using a synthetic corpus that exercises every stage."""

import corpus_pipeline
from marketlens.llm.tables import stored
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 120), "en", f"source{n % 3}") for n in range(100)
]
FOREIGN = 200
TOXIC = 201
COPY = 202
NEAR_COPY = 203
LONG = 204
INJECTED_DOCUMENTS = [
    (FOREIGN, generate_text(0, 120, "αβγδεζηθ"), None, None),
    (TOXIC, f"you idiot {generate_text(500, 40)} you moron", "en", None),
    (COPY, CLEAN_DOCUMENTS[0][1], "en", None),
    (NEAR_COPY, CLEAN_DOCUMENTS[1][1] + " again", "en", None),
    (LONG, generate_text(501, 30_000), None, None),
    (205, None, "en", None),
    (206, "", None, None),
    (None, generate_text(502, 120), None, None),
    CLEAN_DOCUMENTS[2],
]


def write_labels(spark, data_dir):
    labels = [(n, 0) for n in range(50)] + [(None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    write_labels(spark, tmp_path)
    corpus_df = docs_df = with_conflicting_columns(
        spark.createDataFrame(CLEAN_DOCUMENTS + INJECTED_DOCUMENTS, DOCUMENT_SCHEMA)
    )
    expected_ids = [row[0] for row in collect_sorted_tuples(corpus_df, "doc_id")]

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([FOREIGN, 205, 206], [TOXIC], [0, 2], [NEAR_COPY])
    ):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            docs_df.columns == corpus_df.columns
            and [row[0] for row in collect_sorted_tuples(docs_df, "doc_id")]
            == expected_ids
        ), name

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert [
        row[0] for row in collect_sorted_tuples(packed_df.filter("piece = 0"), "doc_id")
    ] == expected_ids
    assert packed_df.filter(f"doc_id = {LONG}").count() > 10


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_labels(spark, tmp_path)
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
