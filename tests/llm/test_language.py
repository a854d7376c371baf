import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import language, queries
from marketlens.llm.tables import sample_per_class
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Synthetic languages. The second is written in two scripts.
SCRIPTS = [("aa", "etaoinsh"), ("bb", "klmuyzjv"), ("bb", "клмуызжв")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n % 200, SCRIPTS[n % 3][1]), SCRIPTS[n % 3][0], None)
        for n in range(360)
    ]
    rows += [
        (None, None, "aa", None),
        (1, "123", "digits", None),
        (2, "unlabelled", None, None),
        rows[0],
    ]
    return language.fit_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )


def test_held_out_documents_are_classified_correctly_and_not_rejected(
    spark, sample_capture
):
    predictions_df = queries.document_languages(spark, sample_capture).filter(
        "held_out"
    )
    rows = predictions_df.join(
        queries.read(spark, sample_capture, "documents"), "doc_id"
    ).collect()

    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_each_script_has_a_centroid_and_unknown_languages_are_rejected(spark, model):
    known_texts = [
        generate_text(-1, num_words, alphabet)
        for _, alphabet in SCRIPTS
        for num_words in (3, 300)
    ]
    unknown_texts = [
        generate_text(-1, 300, "αβγδεζηθ"),
        generate_text(-1, 300, "bcdfgpqrwx"),
    ]
    # Long texts are classified on their full content, not just a prefix.
    long_text = (
        generate_text(-2, 2_000, SCRIPTS[0][1])
        + " "
        + generate_text(-2, 400_000, SCRIPTS[1][1])
    )

    predictions = collect_sorted_tuples(
        language.identify_languages(
            documents(
                spark, [*known_texts, known_texts[1].upper(), long_text, *unknown_texts]
            ),
            model,
        )
    )

    assert [(row[1], row[3]) for row in predictions[:7]] == [
        (lang, False) for lang in "aa aa bb bb bb bb aa".split()
    ]
    assert predictions[7][1] == "bb"
    assert all(row[3] and row[1] in ("aa", "bb") for row in predictions[8:])
    assert set(model.languages) == {"aa", "bb"}


def test_texts_without_letters_are_undetermined(spark, model):
    df = documents(spark, [None, "", "12 + 3 ½ …"]).withColumn(
        "doc_id", F.lit(None).cast("long")
    )

    assert (
        collect_sorted_tuples(
            language.identify_languages(with_conflicting_columns(df), model)
        )
        == [(None, "und", 0.0, True)] * 3
    )
    assert language.identify_languages(df.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_rejects_nothing(spark):
    same_text_df = documents(spark, ["same words"], lang="yy").union(
        documents(spark, ["same words"], lang="xx")
    )
    df = documents(spark, ["same words"])

    assert (
        language.identify_languages(df, language.fit_language_model(same_text_df))
        .first()
        .lang_pred
        == "xx"
    )
    empty_model = language.fit_language_model(same_text_df.limit(0))
    assert collect_sorted_tuples(language.identify_languages(df, empty_model)) == [
        (0, "und", 0.0, False)
    ]


def test_sample_per_class_is_bounded_and_deterministic(spark):
    df = spark.range(5_000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', IF(id < 20, NULL, 'common')) AS lang"
    )

    sample = collect_sorted_tuples(sample_per_class(df.union(df.limit(3)), "lang", 100))

    assert [lang for _, lang in sample] == ["rare"] * 7 + ["common"] * 100
    assert (
        collect_sorted_tuples(sample_per_class(df.repartition(5), "lang", 100))
        == sample
    )


def test_sample_per_class_handles_high_cardinality(spark):
    df = spark.range(3_000).selectExpr("id AS doc_id", "string(id % 1500) AS lang")

    assert sample_per_class(df, "lang", 2).count() == 3_000


@pytest.mark.parametrize("window", [1, 7, 2**20])
def test_scores_match_reference_cosine_similarity_for_any_window_size(
    model, monkeypatch, window
):
    def compute_reference_similarities(text):
        code_points = [
            ord(char.lower()) if char.isalpha() else 0 for char in f" {text} "
        ]
        counts = np.zeros(language.FEATURES)
        multiplier = int(language._MULTIPLIER)
        shift = 32 - language.FEATURE_BITS
        for first, second, third in zip(
            code_points, code_points[1:], [*code_points[2:], 0]
        ):
            bigram_hash = ((first + 1) * multiplier + second) * multiplier % 2**32
            counts[bigram_hash >> shift] += bool(first or second)
            counts[
                (bigram_hash ^ bigram_hash >> 15 ^ third) * multiplier % 2**32 >> shift
            ] += bool(second)
        vector = np.sqrt(counts) * model.idf
        return model.centroids @ vector / np.linalg.norm(vector)

    texts = [
        "a",
        "Tea, 12 TOES!",
        *(generate_text(-3, 40, alphabet) for _, alphabet in SCRIPTS),
    ]
    monkeypatch.setattr(language, "_WINDOW", window)

    predictions = model.classify(pa.array(texts)).to_pylist()

    assert language.count_ngrams(pa.array(texts))[1].tolist() == [
        sum(map(str.isalpha, text)) for text in texts
    ]
    for prediction, similarities in zip(
        predictions, map(compute_reference_similarities, texts)
    ):
        assert prediction["lang_pred"] == model.languages[similarities.argmax()]
        assert prediction["score"] == pytest.approx(similarities.max(), abs=1e-5)
