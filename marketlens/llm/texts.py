"""Arrow text column utilities for Spark tasks: slicing, byte buffers, code points and tokenization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import counts_to_offsets, iter_batch_slices

# Intermediate arrays are tens of times larger than the input text, so the slice size bounds worker memory.
SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 8192
# Sending a batch to Python creates several off-heap copies, so limit each batch to a few slices.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.

    The setting is not restored because results are evaluated lazily. Texts are never split to fit a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise hold on to their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all text operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of a text column, bounded by byte size and row count. Individual texts are never split."""
    yield from iter_batch_slices(
        np.asarray(pc.binary_length(texts)), most_bytes, most_rows
    )
    release_memory()


def split_text_batches(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the size of their ``text`` column."""
    for batch in batches:
        for span in iter_text_slices(batch["text"], **limits):
            yield batch[span]


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, **limits: int
) -> pa.Array:
    """Apply ``func`` to each slice of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[span]) for span in iter_text_slices(texts, **limits)]
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    code_points = np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, counts_to_offsets(np.asarray(pc.utf8_length(texts)))


def build_byte_mask(chars: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode("ascii")))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Process each distinct word once in ``vocabulary``, then map back with ``codes``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray) -> TokenizedTexts:
    """Split texts into words using a separator mask from ``build_byte_mask``."""
    data, offsets = to_byte_buffer(texts)
    is_separator = separators.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_separator[boundaries[:-1]]
    encoded = (
        from_byte_buffer(data, boundaries).filter(pa.array(is_word)).dictionary_encode()
    )
    word_starts = boundaries[:-1][is_word]
    return TokenizedTexts(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )
