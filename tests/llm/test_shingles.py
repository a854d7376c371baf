"""Tests for the shingle prefilter's shuffle at bucket counts that only a very large corpus would reach."""

import pyarrow as pa

from marketlens.llm import shingles, tables
from tests.llm.support import documents, generate_text, collect_sorted_tuples


def collect_link_eligibility(docs_df):
    summaries_df, sets_df = shingles.prefilter_documents(docs_df, 5, 75, tables.stored)
    return collect_sorted_tuples(
        summaries_df.join(sets_df, "digest"), "doc_id", "may_link"
    )


def test_multi_stage_shuffle_matches_single_shuffle(spark, monkeypatch):
    texts = [generate_text(n % 25, 80) + f" ending{n}" * (n % 2) for n in range(40)]
    docs_df = (
        documents(spark, texts)
        .selectExpr("doc_id", "0L AS version", "text")
        .coalesce(3)
    )
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 200)
    single_shuffle_result = collect_link_eligibility(docs_df)

    monkeypatch.setattr(shingles, "FAN_OUT", 3)

    assert collect_link_eligibility(docs_df) == single_shuffle_result
    assert [may_link for _, may_link in single_shuffle_result] == [
        n % 25 < 15 for n in range(40)
    ]


def test_shuffle_payload_stays_compact_with_millions_of_buckets():
    batch = pa.record_batch(
        {"doc_id": [0], "version": [0], "text": [generate_text(0, 300_000)]}
    )

    _, packets = shingles._summarize_slice(
        batch, 5, buckets=1_000 * shingles.FAN_OUT, per_range=shingles.FAN_OUT
    )

    assert len(packets) <= 2 * shingles.FAN_OUT and packets.nbytes < 17 * 150_000
