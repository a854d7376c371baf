import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import (
    jaccard_join,
    queries,
    queries_sql,
    set_relations,
    shingles,
    tables,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_jaccard_join(texts, shingle_size=5, threshold_percent=75):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {
                tuple(w[n : n + shingle_size])
                for n in range(max(1, len(w) - shingle_size + 1))
            }
            if w
            else set()
        )
        for w in words
    ]
    degrees, components = [0] * len(shingle_sets), list(range(len(shingle_sets)))
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and 100 * len(x & y) >= threshold_percent * len(x | y):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [
            f"w{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def test_sample_documents_match_sql(spark, sample_capture):
    result_df = queries.near_duplicate_clusters(spark, sample_capture)

    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_CLUSTERS, sample_capture, "documents"
    )


def test_groups_chains_and_edge_cases_match_brute_force_with_forced_splitting(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 700)
    monkeypatch.setattr(jaccard_join, "LIST_ENTRIES", 8)
    rng = random.Random(0)
    passage = generate_text(1, 80)
    long_text = generate_text(2, 60_000)
    group = [
        apply_random_edits(generate_text(3, 150), rng, rng.randint(0, 6))
        for _ in range(120)
    ]
    chain = [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(10 + n, rng.randint(5, 30))}" for n in range(40)
    ]
    # A Jaccard similarity of 6/8 is exactly at the threshold, and 6/9 is below it.
    threshold_cases = [" ".join("abcdefghijklm"[:length]) for length in (10, 12)] + [
        " ".join("ABCDEFGHIJxyz")
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0btwo",
        "one two three",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "x " * 500,
    ]
    texts = [
        *group,
        *chain,
        *shared_prefix_texts,
        *threshold_cases,
        *edge_cases,
        long_text,
        apply_random_edits(long_text, rng, 900),
        *group[:5],
    ]
    rng.shuffle(texts)

    result_df = jaccard_join.similarity_classes(
        with_conflicting_columns(documents(spark, texts)).repartition(3)
    )

    assert collect_sorted_tuples(result_df) == brute_force_jaccard_join(texts)


def test_dedup_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (5, "short"),
        (7, text + " more"),
        (None, text),
        (9, None),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    )

    deduped_df = jaccard_join.drop_near_duplicates(df)

    assert deduped_df.columns == df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (5,),
        (5,),
        (5,),
        (9,),
    ]
    assert jaccard_join.similarity_classes(df.limit(0)).collect() == []


def test_duplicate_row_does_not_add_an_edge(spark):
    text = generate_text(0, 100)
    rows = [(1, text), (1, text), (2, text + " more"), (3, text)]
    df = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)

    assert collect_sorted_tuples(jaccard_join.similarity_classes(df)) == [
        (1, 96, 1, 2),
        (2, 97, 1, 2),
        (3, 96, 1, 2),
    ]


def test_dedup_keeps_false_positives_from_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(tables, "BITMAP_WORDS", 1)
    texts = [generate_text(n, 60) for n in range(100)]
    df = documents(spark, texts + [f"{text} more" for text in texts])

    deduped_df = jaccard_join.drop_near_duplicates(
        df.withColumn("doc_id", df["doc_id"].cast("int"))
    )

    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(enumerate(texts))


def test_prefilter_prunes_unrelated_texts_and_their_exact_duplicates_but_keeps_near_duplicates(
    spark,
):
    texts = [generate_text(n, 200) + " " + generate_text(-1, 20) for n in range(100)]
    texts += [
        apply_random_edits(text, random.Random(0), 3) for text in texts[:10]
    ] + texts[8:15] * 3
    df = (
        documents(spark, texts)
        .repartition(4)
        .selectExpr("doc_id", "0L AS version", "text")
    )

    summaries, shingle_sets = shingles.prefilter_documents(df, 5, 75, tables.stored)

    candidate_ids = {
        row[0]
        for row in collect_sorted_tuples(
            summaries.join(shingle_sets.filter("may_link"), "digest"), "doc_id"
        )
    }
    assert candidate_ids == {*range(10), *range(100, 110), 110, 111, 117, 118, 124, 125}


@pytest.mark.parametrize("seed", range(5))
def test_posting_list_probe_matches_brute_force_positional_filter(seed):
    rng = np.random.default_rng(seed)
    entries = [
        dict(
            zip(("cell", "size", "reach"), rng.integers(1, (4, 30, 30)).tolist()),
            unit=n,
        )
        for n in range(80)
    ]
    rows = [entry | {"indexed": False} for entry in entries]
    rows += [
        entry | {"indexed": True}
        for entry in entries
        if entry["reach"] >= entry["size"]
    ]

    actual = {
        pair
        for pairs in set_relations.probe_posting_lists(pa.Table.from_pylist(rows))
        for pair in zip(*pairs)
    }

    assert actual == {
        (a["unit"], b["unit"])
        for a, b in combinations(entries, 2)
        if a["cell"] == b["cell"]
        and a["size"] <= b["reach"]
        and b["size"] <= a["reach"]
    }
