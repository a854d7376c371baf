"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Each task splits its texts into pre-tokens (``byte_splits``) and encodes each distinct one with a lazily
built transducer (``transducer``). Decoding feeds token bytes to an incremental UTF-8 decoder
(``utf8_stream``), so it supports both batch and streaming input. No shuffle is needed, and task memory
is limited to the vocabulary, bounded caches and a few megabytes of text.
"""

import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    iter_batch_slices,
    to_list_array,
)
from marketlens.llm.byte_splits import (
    character_classes,
    find_pre_token_offsets,
    segment_offsets,
)
from marketlens.llm.texts import (
    SLICE_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    release_memory,
    sanitize_text,
)
from marketlens.llm.transducer import Merges, Transducer, read_ranks
from marketlens.llm.utf8_stream import Utf8StreamDecoder

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Encoder cache limit, in bytes of distinct pre-tokens. The cache is cleared once it exceeds this size.
_REMEMBERED_BYTES = 4 * 2**20
_IDS_AT_ONCE = 2**18
_ID = np.dtype(np.intc)


def get_ranks_path(name: str = DEFAULT_RANKS) -> str:
    """Return the path of a rank file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row into ``(doc_id, ids)``, without special tokens.

    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Long texts are encoded in
    segments, which does not change their ids. Ties between merges go to the leftmost. Duplicate rows
    and rows with a null id are preserved, empty input yields an empty DataFrame, and other columns
    are ignored.
    """
    merges = Merges.compile(read_ranks(ranks_file))
    char_classes = character_classes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges, char_classes)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
        release_memory()

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)`` using ``decode_token_ids``."""
    return encoded_df.select(
        "doc_id", decode_token_ids("ids", ranks_file).alias("text")
    )


def decode_token_ids(ids: Column | str, ranks_file: str) -> Column:
    """Return a column expression that decodes an array of token ids to text.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids become U+FFFD,
    as does invalid UTF-8, for example when the array is truncated mid-character.
    """
    token_bytes = build_token_bytes_table(read_ranks(ranks_file))

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        decoder = StreamDecoder(token_bytes)
        values, offsets = from_list_array(id_lists)
        return pa.array(
            [decoder.decode(row) for row in np.split(values, offsets[1:])[:-1]],
            pa.string(),
        )

    return decode_udf(ids)


def build_token_bytes_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    replacement = "�".encode()
    return pa.array(
        [tokens_by_id.get(rank, replacement) for rank in range(max(tokens_by_id) + 2)],
        pa.large_binary(),
    )


class Encoder:
    """Per-task BPE encoder for Arrow string arrays."""

    def __init__(
        self, merges: Merges, char_classes: np.ndarray, segment_bytes: int = SLICE_BYTES
    ):
        self._transducer = Transducer(merges)
        self._classes = char_classes
        self._segment_bytes = segment_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = to_byte_buffer(texts)
        bounds = segment_offsets(data, offsets, self._segment_bytes)
        segments = from_byte_buffer(data, bounds)
        parts = [
            self._encode_segments(segments[span])
            for span in iter_batch_slices(np.diff(bounds), self._segment_bytes)
        ]
        ids, counts = map(
            np.concatenate, zip((np.empty(0, _ID), np.empty(0, np.int64)), *parts)
        )
        return to_list_array(
            ids, counts_to_offsets(counts)[np.searchsorted(bounds, offsets)]
        )

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per segment."""
        data, offsets = to_byte_buffer(segments)
        pre_token_offsets = find_pre_token_offsets(segments, self._classes)
        pre_tokens = from_byte_buffer(
            data, pre_token_offsets, pa.large_binary()
        ).dictionary_encode()
        distinct = np.asarray(pre_tokens.dictionary).tolist()
        packed_ids = pa.array(
            [self._known.get(piece) or self._learn(piece) for piece in distinct],
            pa.large_binary(),
        )
        id_bytes, id_offsets = to_byte_buffer(packed_ids.take(pre_tokens.indices))
        return (
            id_bytes.view(_ID),
            np.diff(id_offsets[np.searchsorted(pre_token_offsets, offsets)])
            // _ID.itemsize,
        )

    def _learn(self, pre_token: bytes) -> bytes:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        self._known_bytes += len(pre_token)
        packed_ids = self._known[pre_token] = array(
            _ID.char, self._transducer.encode(pre_token)
        ).tobytes()
        return packed_ids


class StreamDecoder:
    """Incremental token decoder that buffers only the bytes of an incomplete UTF-8 character."""

    def __init__(self, token_bytes: pa.Array):
        self._spellings = token_bytes
        self._stream = Utf8StreamDecoder()

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume token ids and return any newly completed characters."""
        ids = np.asarray(ids)
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int64
        )
        return self._stream.feed(
            to_byte_buffer(self._spellings.take(lookup_ids))[0].tobytes()
        )

    def close(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._stream.close()

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        parts = [
            self.feed(ids[start : start + _IDS_AT_ONCE])
            for start in range(0, len(ids), _IDS_AT_ONCE)
        ]
        return "".join([*parts, self.close()])
