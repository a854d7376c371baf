"""Check that tasks receive texts in small Arrow batches, without truncation."""

import pyarrow as pa
import pytest

from marketlens.llm import texts


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_preserves_user_configured_batch_size(session):
    session.conf.set(texts.BATCH_SETTING, "32m")

    texts.configure_arrow_batch_size(session)

    assert session.conf.get(texts.BATCH_SETTING) == "32m"


def test_limits_batch_size_without_splitting_oversized_text(session):
    short_len = texts.BATCH_BYTES // 8
    long_len = 3 * texts.BATCH_BYTES
    texts_df = session.range(40, numPartitions=1).selectExpr(
        f"repeat('a', if(id = 20, {long_len}, {short_len})) AS text"
    )

    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    texts.configure_arrow_batch_size(session)
    lengths_by_batch = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<long>"
        ).collect()
    ]

    assert sum(lengths_by_batch, []) == [short_len] * 20 + [long_len] + [short_len] * 19
    assert max(map(len, lengths_by_batch)) <= 9
