"""Token counting with a fast path for pre-tokens that encode to a single token.

Before the job starts, each vocabulary entry is encoded on its own to find those that produce exactly
one token. Tasks split texts into pre-tokens, count those entries as 1 without merging, and run BPE
merges only on the rest, once per distinct pre-token. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.arrays import row_sums
from marketlens.llm.pieces import (
    SPACE_MARK,
    PieceModel,
    find_pre_token_offsets,
    add_dummy_prefix,
)
from marketlens.llm.texts import (
    map_text_slices,
    to_byte_buffer,
    from_byte_buffer,
    sanitize_text,
)

# Pre-tokens are deduplicated within a slice, so larger slices avoid more repeated merges.
_SLICE_BYTES = 8 * 2**20


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for each ``(doc_id, text)`` row.

    Counts match SentencePiece, excluding BOS and EOS tokens. Null or empty texts have zero tokens, and
    long texts are not truncated. Duplicate rows and rows with a null ID are preserved. Other
    columns are ignored.
    """
    token_counts = documents.select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(text: Column | str, model_path: str) -> Column:
    """Return a column expression for the number of tokens in ``text``."""
    counter = TokenCounter(PieceModel.load(model_path))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return map_text_slices(counter.count, texts, most_bytes=_SLICE_BYTES)

    return n_tokens(sanitize_text(text))


def find_reachable_tokens(model: PieceModel) -> list[str]:
    """Return the vocabulary entries that encode to a single token. Not every entry is reachable by merges."""
    pieces = list(model.pieces)
    encoded = SentencePieceProcessor(model_proto=model.without_prefix).encode(
        pieces, num_threads=1
    )
    return [piece for piece, ids in zip(pieces, encoded) if len(ids) == 1]


class TokenCounter:
    """Counts tokens per text within a single task."""

    def __init__(self, model: PieceModel):
        self._whole = pa.array(find_reachable_tokens(model), pa.large_string())
        self._merger = SentencePieceProcessor(model_proto=model.without_prefix)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        data, offsets = to_byte_buffer(
            add_dummy_prefix(pc.replace_substring(texts, SPACE_MARK, " "))
        )
        boundaries = find_pre_token_offsets(data, offsets)
        pre_tokens = from_byte_buffer(data, boundaries).dictionary_encode()
        needs_merge = pc.invert(pc.is_in(pre_tokens.dictionary, self._whole))
        counts = np.ones(len(needs_merge), np.int64)
        to_encode = np.asarray(pre_tokens.dictionary.filter(needs_merge)).tolist()
        counts[np.asarray(needs_merge)] = list(
            map(len, self._merger.encode(to_encode, num_threads=1))
        )
        return pa.array(
            row_sums(
                counts[np.asarray(pre_tokens.indices)],
                np.searchsorted(boundaries, offsets),
            )
        )
