"""Toxicity scoring based on fuzzy lexicon matching and context weighting.

The lexicon is learned: a word is included when it, or words sharing its prefix, occur far more often
in toxic examples than in clean ones. Words are matched to terms with ``levenshtein.LexiconMatcher``.
A context window around each match lowers its weight if the term is quoted or reported, and raises it
if the term is directed at the reader. Logistic regression turns the total weight, density and peak
sliding-window weight of the matches into a score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    to_list_array,
)
from marketlens.llm.levenshtein import NO_TERM, LexiconMatcher
from marketlens.llm.shingles import compute_shingle_sets
from marketlens.llm.tables import sample_per_class
from marketlens.llm.texts import (
    TokenizedTexts,
    map_text_slices,
    build_byte_mask,
    to_byte_buffer,
    split_words,
    split_text_batches,
    sanitize_text,
)
from marketlens.session import materialize

# Terms assumed to be abusive before training. Evidence from clean examples can still override them.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)
# Context cues: words that report or discuss a term, and words that direct it at the reader.
REPORTING_WORDS = (
    "called",
    "insult",
    "phrase",
    "quote",
    "quoted",
    "reported",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
    "genannt",
    "nannte",
    "sagte",
    "wort",
    "zitat",
    "citation",
    "déclaré",
    "traité",
    "dijo",
    "llamó",
    "palabra",
)
SECOND_PERSON_WORDS = (
    "you",
    "you're",
    "your",
    "yourself",
    "bist",
    "dich",
    "toi",
    "vous",
    "eres",
    "usted",
)
# Weight multipliers for a match inside quotes, near a reporting word, and near a second-person word.
QUOTED, REPORTED, ADDRESSED = 0.25, 0.5, 1.5
# Context radius and sliding window length for the peak weight feature, both in words.
CONTEXT, STRETCH = 4, 50
# Priors for intercept, total weight, density and peak weight: one insult flags a short comment, not a full page.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 3.0, 1.0)

# Symbols used to obfuscate letters are not treated as word separators.
_OBFUSCATION_CHARS = "$'*@!"
_SEPARATORS = build_byte_mask(
    "".join(
        c
        for c in map(chr, range(128))
        if not c.isalnum() and c not in _OBFUSCATION_CHARS
    )
)
# Prior: 1 word in 1,000 is abusive, and an abusive word multiplies a text's odds of being toxic by 60.
_TERM_LOG_ODDS = math.log(1e-3)
_SEED_LOG_ODDS = math.log(20)
_ODDS_RATIO = 60
# Pool evidence by prefix to cover inflected forms. Words within a text are not independent, so a prefix
# needs far more evidence than a single word. Words with a qualifying prefix get even prior odds.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_STEM_EVIDENCE = 16
_STEM_WORDS = 4
_MIN_WEIGHT = 0.15
_PRIOR_STRENGTH = 0.3
_NUM_MINHASHES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model: ``weights`` is each term's probability of being abusive, ``trust`` its fuzzy match confidence.

    ``innocent`` is an allowlist of fuzzy matches learned from clean texts, such as "closer" for "loser".
    """

    terms: Sequence[str]
    weights: np.ndarray
    trust: np.ndarray
    innocent: Sequence[str] = ()
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return a column expression for the probability that ``text`` is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_text_slices(
                lambda batch: pa.array(
                    _sigmoid(self.features(batch) @ self.coefficients)
                ),
                texts,
            )

        return toxicity(sanitize_text(text))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: intercept, then log1p of total match weight, density and peak weight."""
        texts = _normalize_punctuation(texts)
        words = _tokenize(texts)
        weights = self._word_weights(words.vocabulary)
        positions = np.flatnonzero((weights > 0)[words.codes])
        row_idx = np.searchsorted(words.offsets, positions, "right") - 1
        match_weights = weights[words.codes[positions]] * _compute_context_factors(
            texts, words, positions, row_idx
        )
        prefix_sums = np.append(0, match_weights.cumsum())
        window_ends = np.searchsorted(
            positions, np.minimum(positions + STRETCH, words.offsets[row_idx + 1])
        )
        peak_weight = np.zeros(len(texts))
        np.maximum.at(peak_weight, row_idx, prefix_sums[window_ends] - prefix_sums[:-1])
        total_weight = np.bincount(row_idx, match_weights, len(texts))
        density = 100 * total_weight / (np.diff(words.offsets) + 20)
        # Round off floating-point error in the prefix sums, which depends on the preceding texts.
        return np.column_stack(
            [
                np.ones(len(texts)),
                *np.log1p([total_weight, density, peak_weight.round(6)]),
            ]
        )

    @cached_property
    def matcher(self) -> LexiconMatcher:
        """Lexicon matcher, built lazily in the process that uses it. It grows as it sees new words."""
        return LexiconMatcher(self.terms)

    def _word_weights(self, vocabulary: pa.Array) -> np.ndarray:
        term_ids, distances = self.matcher.match(vocabulary)
        match_idx = np.flatnonzero(term_ids != NO_TERM)
        spellings = vocabulary.take(match_idx)
        term_ids = term_ids[match_idx]
        distances = distances[match_idx]
        is_obfuscated = np.asarray(pc.match_substring_regex(spellings, r"[0-9$*@!]"))
        is_allowlisted = np.asarray(
            pc.is_in(spellings, pa.array(self.innocent, spellings.type))
        )
        confidence = np.where(is_obfuscated, 1, self.trust[term_ids]) ** distances
        weights = np.zeros(len(vocabulary))
        weights[match_idx] = self.weights[term_ids] * confidence * ~is_allowlisted
        return weights


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full text of each ``(doc_id, text)`` row and return ``(doc_id, score, predicted)``.

    ``predicted`` is 1 when ``score >= threshold``. Null or empty texts score the same as texts with no matches.
    Duplicate rows and rows with a null ID are preserved, and an empty input produces an empty result.
    Other columns are ignored.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    seed_terms: Sequence[str] = SEED_TERMS,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, toxic)``, sampling up to ``examples_per_class`` per label.

    Labels other than 0 or 1, and labels with no matching document, are ignored. An ID with conflicting labels
    is treated as toxic. With no labels, the model falls back to the seed terms and prior coefficients. Terms
    are selected on evidence alone, with no cap on lexicon size.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sampled_labels = (
        sample_per_class(valid_labels, "toxic", examples_per_class)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    # Both broadcast tables have at most 2 * examples_per_class rows.
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
    )
    examples = examples.join(
        F.broadcast(materialize(_compute_sample_weights(examples))), "doc_id"
    )
    by_word = examples.mapInArrow(
        _count_words_by_class, "word string, toxic double, clean double"
    ).groupBy("word")
    word_counts = materialize(
        by_word.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate = ((toxic_total or 0) + 1) / (
        (toxic_total or 0) + (clean_total or 0) + 10
    )
    model = _fit_spelling_variants(
        _fit_lexicon(word_counts, base_rate, seed_terms), word_counts, base_rate
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features = model.features(batch["text"])
            feature_lists = to_list_array(
                features.ravel(),
                counts_to_offsets(np.full(len(batch), features.shape[1])),
            )
            yield batch.select(["doc_id", "toxic", "weight"]).append_column(
                "features", feature_lists
            )

    schema = f"{examples.select('doc_id', 'toxic', 'weight').schema.toDDL()}, features array<double>"
    training_data = (
        examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    )
    features = np.asarray(pc.list_flatten(training_data["features"])).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    targets, weights = (np.asarray(training_data[name]) for name in ("toxic", "weight"))
    return replace(model, coefficients=_fit_logistic(features, targets, weights))


def _normalize_punctuation(texts: pa.Array) -> pa.Array:
    """Replace typographic double quotes with ASCII quotes, and other common non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.replace_substring_regex(texts, "[“”„«»]", '"'), "[\xa0¡¿–—…]", " "
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, _SEPARATORS)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _OBFUSCATION_CHARS + "‘’"
    ).dictionary_encode()
    return replace(
        words,
        vocabulary=normalized.dictionary,
        codes=np.asarray(normalized.indices)[words.codes],
    )


def _compute_context_factors(
    texts: pa.Array, words: TokenizedTexts, positions: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the context-based weight multiplier for the match at each word position."""
    window_starts = np.maximum(positions - CONTEXT, words.offsets[row_idx])
    window_ends = np.minimum(positions + CONTEXT + 1, words.offsets[row_idx + 1])

    def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
        is_cue = np.asarray(
            pc.is_in(words.vocabulary, pa.array(cues, words.vocabulary.type))
        )
        cue_positions = np.flatnonzero(is_cue[words.codes])
        return np.searchsorted(cue_positions, window_ends) > np.searchsorted(
            cue_positions, window_starts
        )

    data, offsets = to_byte_buffer(texts)
    match_starts = words.first_bytes[positions]
    line_starts = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    lines = np.searchsorted(line_starts, match_starts, "right")
    quote_offsets = np.flatnonzero(data == ord('"'))
    quotes_at_start, quotes_at_match, quotes_at_end = (
        np.searchsorted(quote_offsets, x)
        for x in (line_starts[lines - 1], match_starts, line_starts[lines])
    )
    is_quoted = ((quotes_at_match - quotes_at_start) % 2 == 1) & (
        quotes_at_end > quotes_at_match
    ) | (data[line_starts[lines - 1]] == ord(">"))
    second_person_factor = np.where(has_nearby_cue(SECOND_PERSON_WORDS), ADDRESSED, 1)
    return np.where(is_quoted, QUOTED, second_person_factor) * np.where(
        has_nearby_cue(REPORTING_WORDS), REPORTED, 1
    )


def _compute_sample_weights(examples: DataFrame) -> DataFrame:
    """Weight each group of near-duplicates as about one example, so its rare words do not all appear abusive."""

    @F.arrow_udf("array<long>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        return map_text_slices(_compute_minhashes, texts)

    signatures = materialize(
        examples.select("doc_id", F.explode(min_hashes("text")).alias("signature"))
    )
    # Safe to broadcast: the number of examples is bounded, and each has only a few signatures.
    with_counts = signatures.join(
        F.broadcast(signatures.groupBy("signature").agg(F.count("*").alias("alike"))),
        "signature",
    )
    return with_counts.groupBy("doc_id").agg((1 / F.median("alike")).alias("weight"))


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, 3)
    non_empty = np.diff(offsets) > 0
    minhashes = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
    for seed in range(_NUM_MINHASHES):
        minhashes[non_empty, seed] = np.minimum.reduceat(
            splitmix64(hashes.view(np.uint64) + seed), offsets[:-1][non_empty]
        )
    return to_list_array(
        minhashes.ravel().view(np.int64),
        counts_to_offsets(np.full(len(texts), _NUM_MINHASHES)),
    )


def _count_words_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency in the toxic and clean examples of each slice."""
    for batch in split_text_batches(batches):
        words = _tokenize(_normalize_punctuation(batch["text"]))
        word_row_keys = np.sort(
            words.codes.astype(np.int64) * len(batch)
            + offsets_to_row_indices(words.offsets)
        )
        codes, row_idx = np.divmod(
            word_row_keys[is_run_start(word_row_keys)], len(batch)
        )
        weights, toxic = (
            np.asarray(batch["weight"])[row_idx],
            np.asarray(batch["toxic"])[row_idx],
        )
        counts = {
            name: np.bincount(codes, weights * mask)
            for name, mask in (("toxic", toxic), ("clean", 1 - toxic))
        }
        yield pa.record_batch({"word": words.vocabulary.cast(pa.string()), **counts})


def _fit_lexicon(
    word_counts: DataFrame, base_rate: float, seed_terms: Sequence[str]
) -> ToxicityModel:
    """Select likely abusive words. ``base_rate`` is the toxic fraction of texts containing a neutral word."""
    abusive_rate = _ODDS_RATIO * base_rate / (_ODDS_RATIO * base_rate + 1 - base_rate)
    toxic_log_ratio = math.log(abusive_rate / base_rate)
    clean_log_ratio = math.log((1 - abusive_rate) / (1 - base_rate))
    evidence = (
        toxic_log_ratio * F.col("toxic") + clean_log_ratio * F.col("clean")
    ).alias("evidence")
    words = word_counts.filter(F.col("word") != "").select("word", evidence)
    is_seed = F.col("word").isin(*seed_terms)
    prefixes = _find_abusive_prefixes(words)
    prior = F.when(is_seed, _SEED_LOG_ODDS).when(
        F.exists(_word_prefixes(), lambda prefix: prefix.isin(prefixes)), 0.0
    )
    scored = words.select(
        "word",
        F.round(prior.otherwise(_TERM_LOG_ODDS) + F.col("evidence"), 6).alias(
            "log_odds"
        ),
    )
    candidates = scored.filter(
        is_seed | (F.col("log_odds") > math.log(_MIN_WEIGHT / (1 - _MIN_WEIGHT)))
    )
    log_odds = dict.fromkeys(seed_terms, _SEED_LOG_ODDS) | dict(candidates.collect())
    terms = sorted(
        (term for term in log_odds if _sigmoid(log_odds[term]) > _MIN_WEIGHT),
        key=lambda t: (-log_odds[t], t),
    )
    return ToxicityModel(
        terms,
        _sigmoid(np.array([log_odds[term] for term in terms])),
        np.ones(len(terms)),
    )


def _word_prefixes() -> Column:
    return F.array_distinct(
        F.array(*(F.substring("word", 1, length) for length in _STEM_LENGTHS))
    )


def _find_abusive_prefixes(words: DataFrame) -> list[str]:
    """Find prefixes shared by several words whose pooled evidence is toxic even without the strongest word."""
    pooled = F.round(
        F.sum("evidence") - F.greatest(F.max("evidence"), F.lit(0)), 6
    ).alias("pooled")
    by_prefix = words.select(
        F.explode(_word_prefixes()).alias("stem"), "evidence"
    ).groupBy("stem")
    abusive = by_prefix.agg(pooled, F.count("*").alias("n")).filter(
        f"pooled > {_STEM_EVIDENCE} and n >= {_STEM_WORDS}"
    )
    return [row.stem for row in abusive.collect()]


def _fit_spelling_variants(
    model: ToxicityModel, word_counts: DataFrame, base_rate: float
) -> ToxicityModel:
    """Learn an allowlist of benign spelling variants, and estimate confidence in unseen variants from rare ones."""

    def find_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, distances = model.matcher.match(batch["word"])
            yield batch.append_column("term", pa.array(term_ids)).filter(distances > 0)

    variants_df = word_counts.mapInArrow(
        find_variants, "word string, toxic double, clean double, term long"
    )
    variants = variants_df.toArrow().sort_by("word")
    toxic, clean, term_ids = (
        np.asarray(variants[name]) for name in ("toxic", "clean", "term")
    )
    is_rare = toxic + clean <= 2
    rare_toxic, rare_clean = (
        np.bincount(term_ids[is_rare], counts[is_rare], len(model.terms))
        for counts in (toxic, clean)
    )
    confidence = (
        ((rare_toxic + 0.8) / (rare_toxic + rare_clean + 1) - base_rate)
        / (1 - base_rate)
    ).clip(0, 1)
    return replace(
        model,
        trust=confidence,
        innocent=variants["word"].filter(clean >= toxic).to_pylist(),
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit logistic regression by damped Newton steps, regularized towards the prior to stabilize small samples."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients.tolist()
