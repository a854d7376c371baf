"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Each pre-token has a priority queue of candidate merges, processed by score and then from left to right.
A dequeued candidate is skipped if a hash of (seed, document, position, piece) falls below the dropout
rate. A word's segmentation therefore varies by position and seed, but a retried task produces the same
ids. The pieces decode to the original text regardless of which merges are skipped.

Pre-tokens of equal length are merged together in vectorised NumPy steps; long pre-tokens use a heap. Both
produce the same pieces. Long texts are split into segments at pre-token boundaries. No shuffle is needed.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    expand_ranges,
    from_list_array,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    iter_batch_slices,
    to_list_array,
)
from marketlens.llm.pieces import PieceModel, find_pre_token_offsets, add_dummy_prefix
from marketlens.llm.texts import (
    to_byte_buffer,
    to_code_points,
    from_byte_buffer,
    split_text_batches,
    sanitize_text,
)

# Maximum pre-token length in characters for vectorised merging, where each step scans the whole queue.
SHORT = 64
_SLICE_BYTES = 2**20
_NO_MERGE = np.iinfo(np.int32).max
_MERGED_AWAY = -1
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B97F4A7C15


def encode(
    documents_df: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row of ``(doc_id, text)`` and return ``(doc_id, ids, n_tokens, round_trip)``.

    ``round_trip`` is true if the ids decode to the text, byte for byte. Without dropout the ids match
    SentencePiece, except that a literal U+2581 uses byte fallback, since it would otherwise decode to a
    space. A null or empty text has no ids. Long texts are encoded in segments, which does not affect the
    ids. Duplicate rows get identical ids; rows with a null id share one dropout key. Empty input
    produces empty output, and other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability.")
    model = PieceModel.load(model_path)
    encoder = Encoder(model, dropout)
    decoder = Decoder(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, most_bytes=_SLICE_BYTES):
            ids = encoder.encode(
                batch["text"], np.asarray(batch["key"]).view(np.uint64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "round_trip": pc.equal(
                        decoder.decode(ids), batch["text"].cast(pa.binary())
                    ),
                }
            )

    key = F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    keyed_df = documents_df.select(
        F.col("doc_id").cast("long"),
        key.alias("key"),
        sanitize_text("text").alias("text"),
    )
    return keyed_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of ``(doc_id, ids)`` and return ``(doc_id, text)``.

    A null or empty list decodes to an empty string. Null, special and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    decoder = Decoder(PieceModel.load(model_path))

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return encoded_df.select(
        "doc_id",
        sanitize_text(decode_ids(F.array_compact("ids")).cast("string")).alias("text"),
    )


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, model: PieceModel):
        piece_bytes = [b""] * (len(model.scores) + 1)
        for piece, piece_id in model.pieces.items():
            piece_bytes[piece_id] = piece.encode()
        for byte_value, piece_id in enumerate(model.byte_ids):
            piece_bytes[piece_id] = bytes([byte_value])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes and strip the dummy prefix space added during encoding."""
        ids, offsets = from_list_array(id_lists)
        empty_id = len(self._spellings) - 1
        data, piece_offsets = to_byte_buffer(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        texts = from_byte_buffer(data, piece_offsets[offsets], pa.large_binary())
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        ).cast(pa.binary())


class Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(
        self, model: PieceModel, dropout: float, segment_bytes: int = 2 * _SLICE_BYTES
    ):
        pieces = model.pieces
        self._segment_bytes = segment_bytes
        self._unknown = len(model.scores)
        self._width = self._unknown + 1
        self._merges = {
            pieces[piece[:split]] * self._width + pieces[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs = pd.Index(np.array(list(self._merges), np.int64))
        self._results = np.array([*self._merges.values(), self._unknown], np.int32)
        # Pieces with equal scores share a rank, so ties are broken by position.
        self._ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].astype(
            np.int32
        )
        self._priorities = np.append(self._ranks * SHORT, np.int32(_NO_MERGE))
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self._letters = np.full(max(char_ids) + 2, self._unknown, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._skip_below = round(dropout * 2**32)

    def encode(self, texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, using its unsigned 64-bit key to seed merge dropout."""
        data, offsets = to_byte_buffer(add_dummy_prefix(texts))
        bounds = _segment_offsets(data, offsets, self._segment_bytes)
        segments = from_byte_buffer(data, bounds)
        first_segments = np.searchsorted(bounds, offsets)
        # Advance each segment's key by its character offset in the text, so segmenting does not affect dropout.
        text_indices = offsets_to_row_indices(first_segments)
        char_offsets = counts_to_offsets(np.asarray(pc.utf8_length(segments)))
        keys = (
            keys[text_indices]
            + (char_offsets[:-1] - char_offsets[first_segments[text_indices]]).astype(
                np.uint64
            )
            * _GOLDEN_RATIO_MULTIPLIER
        )
        batch_slices = iter_batch_slices(np.diff(bounds), self._segment_bytes)
        chunks = [
            self._encode_segments(segments[span], keys[span]) for span in batch_slices
        ]
        ids, id_offsets = from_list_array(
            pa.chunked_array(chunks, pa.list_(pa.int32()))
        )
        return to_list_array(ids, id_offsets[first_segments])

    def _encode_segments(self, segments: pa.Array, keys: np.ndarray) -> pa.ListArray:
        code_points, offsets = to_code_points(segments)
        symbols = self._letters.take(code_points, mode="clip")
        word_offsets = find_pre_token_offsets(code_points, offsets)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        segment_indices = offsets_to_row_indices(np.searchsorted(word_offsets, offsets))
        word_keys = splitmix64(
            keys[segment_indices]
            + (starts - offsets[segment_indices]).astype(np.uint64)
            * _GOLDEN_RATIO_MULTIPLIER
        )
        for length in np.flatnonzero(np.bincount(lengths[lengths <= SHORT])[2:]) + 2:
            words = np.flatnonzero(lengths == length)
            positions = starts[words] + np.arange(length)[:, None]
            symbols[positions] = self._merge_side_by_side(
                symbols[positions], word_keys[words]
            )
        for word in np.flatnonzero(lengths > SHORT):
            span = slice(word_offsets[word], word_offsets[word + 1])
            symbols[span] = self._merge_by_heap(
                symbols[span].tolist(), word_keys[word : word + 1]
            )
        return self._spell(symbols, code_points, offsets)

    def _skipped(
        self, word_keys: np.ndarray, positions: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        candidate_keys = (positions.astype(np.int64) * self._width + piece_ids).view(
            np.uint64
        )
        return splitmix64(word_keys + candidate_keys) >> 32 < self._skip_below

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or the unknown id if the pair has no merge."""
        return self._results[
            self._pairs.get_indexer(left.astype(np.int64) * self._width + right)
        ]

    def _merge_side_by_side(
        self, char_ids: np.ndarray, word_keys: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to equal-length words, one per column. Each piece is stored at its first character."""
        length, num_words = char_ids.shape
        # Flattened (position, word) arrays, with a sentinel row of unknown symbols marking both ends of each word.
        symbols = np.append(char_ids, np.full(num_words, self._unknown, np.int32))
        indices = np.arange(len(symbols))
        next_index = indices + num_words
        prev_index = np.roll(indices, num_words)
        candidates = np.full(len(symbols), self._unknown, np.int32)
        priorities = np.full(len(symbols), _NO_MERGE, np.int32)

        def enqueue_merges(left: np.ndarray, right: np.ndarray) -> None:
            candidates[left] = merged = self._merged(symbols[left], symbols[right])
            priorities[left] = self._priorities[merged] | (left // num_words)

        enqueue_merges(indices[: -2 * num_words], indices[num_words:-num_words])
        while True:
            best_priorities = priorities.reshape(-1, num_words).min(axis=0)
            active_words = np.flatnonzero(best_priorities != _NO_MERGE)
            if not len(active_words):
                return symbols[:-num_words].reshape(length, num_words)
            positions = best_priorities[active_words] % SHORT
            left = positions * num_words + active_words
            priorities[left] = _NO_MERGE
            left = left[
                ~self._skipped(word_keys[active_words], positions, candidates[left])
            ]
            right = next_index[left]
            symbols[left], symbols[right], priorities[right] = (
                candidates[left],
                _MERGED_AWAY,
                _NO_MERGE,
            )
            next_index[left] = successors = next_index[right]
            prev_index[successors] = left
            enqueue_merges(
                np.append(prev_index[left], left), np.append(left, successors)
            )

    def _merge_by_heap(self, symbols: list[int], word_key: np.ndarray) -> list[int]:
        """Apply BPE merges to one word of any length in O(n log n)."""
        end = len(symbols)
        symbols.append(self._unknown)
        next_index = list(range(1, end + 2))
        prev_index = [end, *range(end)]
        heap: list[tuple[int, int, int, int, int]] = []

        def enqueue_merge(left: int, right: int) -> None:
            if (
                merged := self._merges.get(symbols[left] * self._width + symbols[right])
            ) is not None:
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[merged]),
                        left,
                        symbols[left],
                        symbols[right],
                        merged,
                    ),
                )

        for position in range(end - 1):
            enqueue_merge(position, position + 1)
        while heap:
            _, left, left_symbol, right_symbol, merged = heapq.heappop(heap)
            right = next_index[left]
            if symbols[left] != left_symbol or symbols[right] != right_symbol:
                continue
            if (
                self._skip_below
                and self._skipped(word_key, np.array([left]), np.array([merged]))[0]
            ):
                continue
            symbols[left], symbols[right] = merged, _MERGED_AWAY
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            enqueue_merge(prev_index[left], left)
            enqueue_merge(left, next_index[left])
        return symbols[:-1]

    def _spell(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Drop the slots emptied by merges and apply byte fallback to out-of-vocabulary characters."""
        piece_positions = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols[piece_positions]
        oov_indices = np.flatnonzero(ids == self._unknown)
        oov_code_points = code_points[piece_positions[oov_indices]]
        id_counts = np.ones(len(ids), np.int64)
        id_counts[oov_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        id_offsets = counts_to_offsets(id_counts)
        ids = np.repeat(ids, id_counts)
        utf8 = np.frombuffer(str(oov_code_points, "utf-32-le").encode(), np.uint8)
        ids[expand_ranges(id_offsets[oov_indices], id_counts[oov_indices])[1]] = (
            self._byte_ids[utf8]
        )
        return to_list_array(ids, id_offsets[np.searchsorted(piece_positions, offsets)])


def _segment_offsets(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Return segment boundaries: the text offsets plus the next pre-token boundary after every ``size`` bytes."""
    pre_token_offsets = find_pre_token_offsets(data, offsets)
    return np.union1d(
        offsets,
        pre_token_offsets[
            np.searchsorted(pre_token_offsets, np.arange(size, len(data), size))
        ],
    )
