"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalized TF-IDF vector of hashed character bigrams and trigrams.
Each language's examples are clustered with spherical k-means so that different registers and scripts
get their own centroids. The centroid with the highest cosine similarity gives the prediction, which
is rejected if the similarity is far below that of the language's examples of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from marketlens.llm.tables import sample_per_class
from marketlens.llm.texts import (
    map_text_slices,
    to_code_points,
    split_text_batches,
    iter_text_slices,
    sanitize_text,
)
from marketlens.session import materialize

UNDETERMINED = "und"
FEATURE_BITS = 13
FEATURES = 2**FEATURE_BITS
# Prefix lengths, in characters, at which the rejection thresholds are calibrated.
CALIBRATION_LENGTHS = (4, 16, 64, 256, 1024, 4096)
_K_MEANS_STEPS = 10
_BOUNDS = {"most_bytes": 2**19, "most_rows": 256}
# N-grams are counted in windows of this many characters, regardless of text length.
_WINDOW = 2**20
_MULTIPLIER = np.uint32(0x9E3779B1)
VERDICT = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one row of ``languages``, ``centroids`` and ``floors`` per centroid.

    ``floors`` holds the minimum accepted cosine similarity at each letter count in ``letters``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    letters: np.ndarray
    floors: np.ndarray

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``."""

        @F.arrow_udf(VERDICT)
        def nearest_language(texts: pa.Array) -> pa.Array:
            return map_text_slices(self.classify, texts, **_BOUNDS)

        return nearest_language(sanitize_text(text))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score and rejection flag for each text."""
        counts, n_letters = count_ngrams(texts)
        nearest = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        threshold = np.zeros(len(texts))
        if self.languages:
            similarities = tf_idf(counts, self.idf) @ self.centroids.T
            nearest = np.where(n_letters > 0, similarities.argmax(axis=1), -1)
            score = similarities.max(axis=1).clip(0, 1).astype(np.float64)
        for centroid in np.unique(nearest[nearest >= 0]):
            mask = nearest == centroid
            threshold[mask] = np.interp(
                np.log(n_letters[mask]),
                np.log(self.letters[centroid]),
                self.floors[centroid],
            )
        labels = np.array([*self.languages, UNDETERMINED])[nearest]
        columns = [
            pa.array(labels, pa.string()),
            pa.array(score),
            pa.array((n_letters == 0) | (score < threshold)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` for each ``(doc_id, text)`` row, using the full text.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Other rejected
    texts still report their nearest language. Ties are broken alphabetically. A model with no centroids
    labels all texts ``und`` and rejects only those without letters. Duplicate rows and rows with a null
    id are preserved, and empty input returns an empty result. Other columns are ignored.
    """
    return documents.select("doc_id", model.verdict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1_500,
    centroids_per_language: int = 4,
    tolerance: float = 0.6,
    calibration_examples: int = 300,
) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)`` rows, ignoring those with no language or no letters.

    At most ``examples_per_language`` rows are used per language; ``doc_id`` is only the sampling key.
    The rejection threshold is ``tolerance`` times the first-percentile cosine similarity of the
    language's examples, measured on at most ``calibration_examples`` of them.
    """
    rows = labelled.select(
        "doc_id", sanitize_text("text").alias("text"), F.col("lang").cast("string")
    )
    examples = materialize(
        sample_per_class(rows, "lang", examples_per_language)
        .select("lang", "text")
        .distinct()
    )
    frequencies = examples.mapInArrow(
        _count_document_frequencies, "feature int, texts long"
    )
    totals = frequencies.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.bincount(
        np.asarray(totals["feature"]), np.asarray(totals["texts"]), FEATURES + 1
    )
    idf = (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_language(
            group, idf, centroids_per_language, tolerance, calibration_examples
        )

    schema = "lang string, number long, centroid array<float>, letters array<double>, floors array<double>"
    fitted = examples.groupBy("lang").applyInArrow(fit_group, schema).toArrow()
    fitted = fitted.sort_by([("lang", "ascending"), ("number", "ascending")])
    return LanguageModel(
        idf,
        fitted["lang"].to_pylist(),
        from_list_array(fitted["centroid"])[0].reshape(-1, FEATURES),
        *(
            from_list_array(fitted[name])[0].reshape(-1, len(CALIBRATION_LENGTHS))
            for name in ("letters", "floors")
        ),
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and letter count of each text. Non-letters act as word separators."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    letter_counts = np.zeros(len(texts), np.int64)
    for start in range(0, len(code_points), _WINDOW):
        # N-grams that start in this window can extend up to two characters into the next.
        letters = _folded(code_points[start : start + _WINDOW + 2])
        is_letter = letters > 0
        bigrams = (
            (letters[:-1] + np.uint32(1)) * _MULTIPLIER + letters[1:]
        ) * _MULTIPLIER
        trigrams = (bigrams[:-1] ^ (bigrams[:-1] >> 15) ^ letters[2:]) * _MULTIPLIER
        # Bigrams must contain a letter and trigrams must have one in the middle, so neither spans two texts.
        row_offsets = (
            offsets_to_row_indices((offsets - start).clip(0, len(letters))) * FEATURES
        )
        flat_indices = np.append(
            (row_offsets[:-1] + (bigrams >> (32 - FEATURE_BITS)))[:_WINDOW][
                (is_letter[:-1] | is_letter[1:])[:_WINDOW]
            ],
            (row_offsets[1:-1] + (trigrams >> (32 - FEATURE_BITS)))[is_letter[1:-1]],
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
        letter_counts += row_sums(is_letter, (offsets - start).clip(0, _WINDOW))
    return counts.reshape(len(texts), FEATURES), letter_counts


def _folded(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letter code points and map all others to 0."""
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    lookup[distinct] = [
        ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        for code_point in distinct
    ]
    return lookup.take(code_points)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors. Square-root scaling keeps repeated lines from dominating a text."""
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-9)[:, None]
    return vectors


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in a partition. An extra feature holds the total document count."""
    doc_freqs = np.zeros(FEATURES + 1, np.int64)
    for batch in split_text_batches(batches, **_BOUNDS):
        doc_freqs += np.append(
            (count_ngrams(batch["text"])[0] > 0).sum(axis=0), len(batch)
        )
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": features.astype(np.int32), "texts": doc_freqs[features]}
    )


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return TF-IDF vectors and letter counts, dropping texts without letters."""
    vectors = np.empty((len(texts), FEATURES), np.float32)
    n_letters = np.empty(len(texts), np.int64)
    for span in iter_text_slices(texts, **_BOUNDS):
        counts, n_letters[span] = count_ngrams(texts[span])
        vectors[span] = tf_idf(counts, idf)
    return (
        (vectors, n_letters)
        if n_letters.all()
        else (vectors[n_letters > 0], n_letters[n_letters > 0])
    )


def _fit_language(
    examples: pa.Table,
    idf: np.ndarray,
    max_centroids: int,
    tolerance: float,
    max_calibration_examples: int,
) -> pa.Table:
    texts = examples["text"].combine_chunks().sort()
    centroids = _spherical_k_means(_vectorize_texts(texts, idf)[0], max_centroids)
    median_letters = np.ones(len(CALIBRATION_LENGTHS))
    thresholds = np.zeros(len(CALIBRATION_LENGTHS))
    calibration_texts = texts.take(
        np.arange(0, len(texts), 1 + len(texts) // max_calibration_examples)
    )
    for i, length in enumerate(CALIBRATION_LENGTHS):
        vectors, n_letters = _vectorize_texts(
            pc.utf8_slice_codeunits(calibration_texts, 0, length), idf
        )
        if len(vectors):
            similarities = (vectors @ centroids.T).max(axis=1)
            # Examples shorter than the prefix length are not representative of texts of that length.
            median_letters[i] = np.median(n_letters)
            thresholds[i] = tolerance * np.quantile(
                similarities[n_letters >= median_letters[i]], 0.01
            )
    # Lower the thresholds for small samples, where centroids overfit and inflate the similarities.
    thresholds *= len(texts) / (len(texts) + 10)
    n_centroids = len(centroids)

    def to_list_column(values: np.ndarray) -> pa.Array:
        return to_list_array(
            values.ravel(), counts_to_offsets(np.full(n_centroids, values.shape[1]))
        )

    return pa.table(
        {
            "lang": examples["lang"].take(np.zeros(n_centroids, np.int64)),
            "number": np.arange(n_centroids),
            "centroid": to_list_column(centroids),
            "letters": to_list_column(
                np.tile(np.maximum.accumulate(median_letters), (n_centroids, 1))
            ),
            "floors": to_list_column(np.tile(thresholds, (n_centroids, 1))),
        }
    )


def _spherical_k_means(
    vectors: np.ndarray, max_clusters: int, min_cluster_size: int = 20
) -> np.ndarray:
    """Return unit-length centroids, dropping undersized clusters such as those of mislabelled texts."""
    if not len(vectors):
        return vectors
    n_clusters = min(max_clusters, 1 + len(vectors) // (2 * min_cluster_size))
    # Initialize deterministically by bucketing the vectors into quantiles of similarity to the mean.
    assignments = (
        np.argsort(np.argsort(vectors @ vectors.mean(axis=0), kind="stable"))
        * n_clusters
        // len(vectors)
    )
    for _ in range(_K_MEANS_STEPS):
        sizes = np.bincount(assignments)
        clusters = np.flatnonzero(sizes >= min(min_cluster_size, sizes.max()))
        centroids = _l2_normalize(
            (clusters[:, None] == assignments).astype(np.float32) @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids
