"""Find consecutively repeated word sequences in texts and collapse the repeats.

A *run* is a span of words with minimal period ``q`` that meets the ``RunThresholds`` and cannot be extended
in either direction. Any such span must cover a probe position on a grid whose stride grows with ``q``, so
the number of probes over all periods is a harmonic sum: a few per word. At each probe, the text's grammar
(see ``recompression``) gives the exact longest common extension with the position ``q`` words later, in
both directions. Each task processes its own texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    expand_ranges,
    counts_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    row_sums,
    iter_batch_slices,
)
from marketlens.llm.recompression import BACKWARD, Grammar
from marketlens.llm.texts import (
    TokenizedTexts,
    build_byte_mask,
    split_words,
    split_text_batches,
    sanitize_text,
)

WHITE_SPACE = " \t\n\v\f\r"
_RUN_FIELDS = ("start", "length", "period")
_RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_POINTS_AT_ONCE = 2**18


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 6
    least_repeats: int = 4

    def __post_init__(self):
        if self.least_repeats < 2:
            raise ValueError("A run repeats its period at least twice.")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.least_words, self.least_repeats * periods)


def find_periodic_runs(
    documents_df: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``(doc_id, n_words, runs, collapsed)`` for each row of ``(doc_id, text)``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` holds the ``start``,
    ``length`` and ``period`` of every run, sorted by start and then period; runs may overlap or nest.
    ``collapsed`` drops each run's words after its first period and joins the rest with single spaces.

    A null or empty text has no words, no runs and an empty ``collapsed``. Long texts are searched in full,
    using about 150 bytes of task memory per word. Duplicate rows and rows with a null id each produce a
    result, and empty input produces empty output. Other columns are ignored.
    """
    separators = build_byte_mask(WHITE_SPACE)

    def find_runs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], separators)
            starts, lengths, periods = find_runs_in_codes(
                words.codes, words.offsets, thresholds
            )
            run_offsets = np.searchsorted(starts, words.offsets)
            fields = [
                starts - words.offsets[offsets_to_row_indices(run_offsets)],
                lengths,
                periods,
            ]
            runs = pa.ListArray.from_arrays(
                run_offsets.astype(np.int32),
                pa.StructArray.from_arrays(fields, _RUN_FIELDS),
            )
            collapsed = _remove_word_ranges(words, starts + periods, starts + lengths)
            n_words = np.diff(words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "runs": runs,
                    "collapsed": collapsed,
                }
            )

    return documents_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).mapInArrow(find_runs_in_batches, _RESULT)


def find_runs_in_codes(
    codes: np.ndarray, offsets: np.ndarray, thresholds: RunThresholds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (starts, lengths, periods) of runs in concatenated integer-encoded texts, sorted by start and period."""
    # All texts share one grammar. Unique sentinels between them stop extensions at text boundaries.
    delimited_codes = np.insert(
        codes, offsets, codes.max(initial=0) + 1 + np.arange(len(offsets))
    )
    grammar = Grammar(delimited_codes)
    run_batches = [np.empty((3, 0), np.int64)]
    for text_indices, probes, periods in _iter_probe_batches(offsets, thresholds):
        is_candidate = codes[probes] == codes[probes + periods]
        sentinel_counts = text_indices[is_candidate] + 1
        probes = probes[is_candidate]
        periods = periods[is_candidate]
        pairs = (probes + sentinel_counts, probes + sentinel_counts + periods)
        starts = probes - grammar.extensions(*pairs, BACKWARD)
        ends = probes + periods + grammar.extensions(*pairs)
        runs = np.stack([starts, ends - starts, periods])
        run_batches.append(
            _deduplicate_runs(runs[:, ends - starts >= thresholds.shortest(periods)])
        )
    starts, lengths, periods = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _iter_probe_batches(
    offsets: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, word position, period) probes.

    No run is missed, because each has a full stride of words that equal the word one period later.
    """
    text_lengths = np.diff(offsets)
    text_indices, periods = expand_ranges(
        np.ones_like(text_lengths), text_lengths // thresholds.least_repeats
    )
    strides = thresholds.shortest(periods) - periods
    probe_counts = (text_lengths[text_indices] - periods) // strides
    for span in iter_batch_slices(probe_counts, _POINTS_AT_ONCE):
        grid_indices, multiples = expand_ranges(
            np.ones_like(probe_counts[span]), probe_counts[span]
        )
        rows = text_indices[span][grid_indices]
        yield rows, offsets[rows] + multiples * strides[span][
            grid_indices
        ] - 1, periods[span][grid_indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, length), keeping the smallest period.

    The same span is found from several probes, and also for multiples of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, is_run_start(runs[0], runs[1])]


def _remove_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given word ranges and join each text's remaining words with spaces."""
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, ends, -1)
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    remaining_words = pa.LargeListArray.from_arrays(
        counts_to_offsets(row_sums(keep_mask, words.offsets)),
        words.vocabulary.take(words.codes[keep_mask]),
    )
    return pc.binary_join(remaining_words, pa.scalar(" ", pa.large_string())).cast(
        pa.string()
    )
