"""Toxicity model tests. The toxic terms and surrounding text are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries, toxicity
from marketlens.llm.levenshtein import NO_TERM, LexiconMatcher, max_edit_distance
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

WORDS = st.text("abé", min_size=1, max_size=11)
INFLECTED_TERMS = [f"zwack{ending}{vowel}" for ending in "bcdfg" for vowel in "aeo"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_filler_text(seed, word_count):
    """Generate filler words that cannot accidentally match a lexicon term."""
    return generate_text(seed, word_count, "jkpqvxyαβγδεζηθικλμνξπρτυφχψω")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row, prev_row = [i], row
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(
    terms=st.lists(WORDS, max_size=8, unique=True),
    words=st.lists(st.text("abéx", max_size=12), max_size=20),
)
def test_matcher_finds_nearest_term_within_max_edit_distance(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term, term[1:], f"x{term}", f"{term[:-2]}x")
    ]

    matches = zip(*LexiconMatcher(terms).match(pa.array(words, pa.string())))

    for word, (term, distance) in zip(words, matches):
        candidates = [
            (d, n)
            for n, candidate in enumerate(terms)
            if (d := edit_distance(word, candidate)) <= max_edit_distance(candidate)
        ]
        assert (distance, term) == min(candidates, default=(0, NO_TERM))


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        injected_terms = (
            rng.choices(["grumbler", "snollygoster", "loser"], k=3)
            if n % 5 == 0
            else ["closer"] * (n % 7 == 0)
        )
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_filler_text(n, 30),
                        *injected_terms,
                        generate_filler_text(-n, 30),
                    ]
                ),
                int(n % 5 == 0),
            )
        )
    # Long non-toxic documents with a single toxic term, and inflections of a toxic term that each occur only once.
    rows += [
        (500 + n, f"{generate_filler_text(500 + n, 2_000)} {term}", 0)
        for n, term in enumerate(["loser", "grumbler"] * 3)
    ]
    rows += [
        (600 + n, f"{generate_filler_text(600 + n, 30)} grumbler {form}", 1)
        for n, form in enumerate(INFLECTED_TERMS)
    ]
    # Near-duplicates of one toxic document. Their filler words must not be learned as toxic terms.
    rows += [
        (400 + n, f"{generate_filler_text(999, 200)} loser grumbler loser {n}", 1)
        for n in range(40)
    ]
    documents_df = spark.createDataFrame(
        [(n, text, None, None) for n, text, _ in rows] + [(900, None, None, None)],
        DOCUMENT_SCHEMA,
    )
    labels = [(n, toxic) for n, _, toxic in rows] + [
        (None, 1),
        (1, None),
        (0, 1),
        (900, 0),
        (901, 1),
    ]
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(documents_df),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
    )


def test_learned_lexicon_contains_exactly_the_toxic_terms(model):
    assert set(model.terms) - set(toxicity.SEED_TERMS) == {
        "grumbler",
        "snollygoster",
        "loser",
        *INFLECTED_TERMS,
    }


def test_flags_misspelled_terms_but_not_quoted_terms(spark, model):
    long_text = generate_filler_text(1_000, 200_000)
    expected_labels = {
        "You GRUMBLER!!!": 1,
        "what a grumbl3r": 1,
        "such a snolygostar, truly": 1,
        "you l*ser": 1,
        "you are an idiot": 1,
        f"{long_text} you loser, you grumbler, you snollygoster, you loser": 1,
        "come closer, you": 0,
        'The word "grumbler" is rude.': 0,
        "They said “loser” and left.": 0,
        f"{long_text} loser": 0,
        "": 0,
        None: 0,
    }

    actual = collect_sorted_tuples(
        toxicity.score_toxicity(
            with_conflicting_columns(documents(spark, list(expected_labels))), model
        )
    )

    assert [row[2] for row in actual] == list(expected_labels.values())
    assert all(0 <= row[1] <= 1 for row in actual) and actual[-1][1] == actual[-2][1]


def test_features_are_independent_of_other_texts_in_batch(model):
    texts = ['an open " mark, you', "loser", '" said', "> loser"]

    batch_features = model.features(pa.array(texts))

    assert np.array_equal(
        batch_features, np.vstack([model.features(pa.array([text])) for text in texts])
    )


def test_falls_back_to_seed_terms_without_labels(spark):
    documents_df = spark.createDataFrame(
        [(None, "you idiot", None, None), (1, "hello", None, None)] * 2, DOCUMENT_SCHEMA
    )

    seed_model = toxicity.fit_toxicity_model(
        documents_df, spark.createDataFrame([], LABEL_SCHEMA)
    )

    assert (
        collect_sorted_tuples(
            toxicity.score_toxicity(documents_df, seed_model), "doc_id", "predicted"
        )
        == [(None, 1)] * 2 + [(1, 0)] * 2
    )
    assert toxicity.score_toxicity(documents_df.limit(0), seed_model).collect() == []


def test_held_out_predictions_have_high_recall_and_precision(spark, sample_capture):
    capture_dir = sample_capture.replace("sf0.01", "sf0.1")
    held_out_df = queries.document_toxicity(spark, capture_dir).filter("held_out")

    rows = collect_sorted_tuples(
        held_out_df.join(queries.read(spark, capture_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )

    true_positives = rows.count((1, 1))
    assert (
        true_positives >= 0.9 * (true_positives + rows.count((1, 0)))
        and rows.count((0, 1)) <= 0.05 * true_positives
    )


def test_scores_match_reference_and_threshold_is_inclusive(spark):
    terms = ["grumbler", "loser"]
    weights = [0.9, 0.6]
    edit_discounts = [0.5, 0.25]
    model = toxicity.ToxicityModel(
        terms, np.array(weights), np.array(edit_discounts), innocent=["closer"]
    )

    def compute_reference_score(lines):
        words = [
            (word, line[0] == ">") for line in lines for word in line if word != ">"
        ]
        word_scores = [0.0] * len(words)
        for i, (word, is_quoted) in enumerate(words):
            context_words = {
                neighbor
                for neighbor, _ in words[
                    max(i - toxicity.CONTEXT, 0) : i + toxicity.CONTEXT + 1
                ]
            }
            context_weight = (
                toxicity.QUOTED
                if is_quoted
                else toxicity.ADDRESSED if "you" in context_words else 1
            )
            for term, weight, discount in zip(terms, weights, edit_discounts):
                if (edits := edit_distance(word, term)) <= max_edit_distance(
                    term
                ) and word != "closer":
                    word_scores[i] = (
                        weight
                        * discount**edits
                        * context_weight
                        * (toxicity.REPORTED if "said" in context_words else 1)
                    )
        max_window_score = max(
            (sum(word_scores[i : i + toxicity.STRETCH]) for i in range(len(words))),
            default=0,
        )
        features = [
            1,
            *np.log1p(
                [
                    sum(word_scores),
                    100 * sum(word_scores) / (len(words) + 20),
                    max_window_score,
                ]
            ),
        ]
        return 1 / (1 + np.exp(-np.dot(features, model.coefficients)))

    rng = random.Random(0)
    vocabulary = [
        *terms,
        "grumblr",
        "looser",
        "closer",
        "you",
        "said",
        ">",
        *generate_filler_text(0, 60).split(),
    ]
    tokenized_docs = [
        [
            rng.choices(vocabulary, k=rng.randint(1, 40))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(60)
    ]
    documents_df = documents(
        spark, ["\n".join(map(" ".join, lines)) for lines in tokenized_docs]
    )

    scores = [
        score
        for _, score, _ in collect_sorted_tuples(
            toxicity.score_toxicity(documents_df, model)
        )
    ]

    assert scores == pytest.approx(
        [compute_reference_score(lines) for lines in tokenized_docs], abs=1e-6
    )
    predicted = [
        row[2]
        for row in collect_sorted_tuples(
            toxicity.score_toxicity(documents_df, model, threshold=scores[0])
        )
    ]
    assert predicted == [int(score >= scores[0]) for score in scores]


def test_training_learns_large_lexicon_and_ignores_held_out_labels(spark):
    toxic_terms = sorted({*generate_text(0, 2_300, "bcdfghlmnrst").split(), "z" * 60})
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(120)]
    texts = [
        " ".join(random.Random(n).sample(toxic_terms, len(toxic_terms)))
        for n in range(16)
    ]
    labels = [(n, int((n < 16) != held_out[n])) for n in range(120)]
    documents_df = documents(
        spark, texts + [generate_filler_text(n, 2_000) for n in range(16, 120)]
    )

    model = queries.train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )

    assert collect_sorted_tuples(
        documents_df.select("doc_id", queries.held_out())
    ) == list(enumerate(held_out))
    assert (
        set(model.terms) - set(toxicity.SEED_TERMS) == set(toxic_terms)
        and len(toxic_terms) > 2_000
    )
