"""Check the grammar against its input sequence, and periodic runs against a brute-force search."""

import hashlib
import random
import re

import numpy as np
import pytest

from marketlens.llm import periodic_runs, queries
from marketlens.llm.arrays import counts_to_offsets
from marketlens.llm.periodic_runs import (
    RunThresholds,
    find_periodic_runs,
    find_runs_in_codes,
)
from marketlens.llm.recompression import BACKWARD, Grammar
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def generate_repetitive_sequence(rng, size):
    """Generate a sequence with nested repeats over a small alphabet."""
    symbols = []
    while len(symbols) < size:
        pattern = (
            symbols[-rng.randint(1, 30) :]
            if rng.random() < 0.3
            else rng.choices(range(3), k=rng.randint(1, 4))
        )
        symbols += pattern * rng.randint(1, 6)
    return symbols[:size]


def reference_runs(words, thresholds=RunThresholds()):
    """Return (start, length, period) for each run by trying every period at every position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // thresholds.least_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, codes[:-period] != codes[period:], True]
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries) - 1 + period
        is_long = lengths >= max(
            thresholds.least_words, thresholds.least_repeats * period
        )
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_summary(doc_id, words):
    """Compute the expected ``queries.summarize_periodic_runs`` row for one document."""
    runs = reference_runs(words)
    repeat_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    deduped_text = " ".join(
        word for pos, word in enumerate(words) if pos not in repeat_positions
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (runs_csv, deduped_text)
        ),
    )


def common_prefix_length(left, right):
    return next(pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)


def test_grammar_expands_to_input_and_is_compact_for_periodic_input():
    def expand(symbol):
        body, repeats = rules.get(symbol, ((), 0))
        return [word for part in body for word in expand(part)] * repeats or [symbol]

    for symbols in (
        generate_repetitive_sequence(random.Random(0), 2_000),
        [0, 1, 2, 2, 1] * 20_000,
    ):
        grammar = Grammar(np.array([8, *symbols, 9]))
        rules = grammar.rules()
        assert expand(grammar.root) == [8, *symbols, 9]
    assert len(rules) < 50


def test_longest_common_extensions_match_brute_force_in_both_directions():
    rng = random.Random(1)
    for size in [1, 2, 3, *(rng.randint(4, 90) for _ in range(30))]:
        symbols = [8, *generate_repetitive_sequence(rng, size), 9]
        pairs = [
            (a, b)
            for a in range(1, len(symbols))
            for b in range(1, len(symbols))
            if a != b
        ]
        grammar = Grammar(np.array(symbols))
        positions = np.array(pairs).T

        assert grammar.extensions(*positions).tolist() == [
            common_prefix_length(symbols[a:], symbols[b:]) for a, b in pairs
        ]
        expected_backward = [
            common_prefix_length(symbols[a - 1 :: -1], symbols[b - 1 :: -1])
            for a, b in pairs
        ]
        assert grammar.extensions(*positions, BACKWARD).tolist() == expected_backward


@pytest.mark.parametrize(
    "rules", [RunThresholds(), RunThresholds(2, 2), RunThresholds(20, 3)]
)
def test_runs_match_brute_force_and_respect_document_boundaries(rules, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_POINTS_AT_ONCE", 500)
    rng = random.Random(2)
    texts = [
        [],
        [0] * 5,
        [0] * 6,
        [],
        *(generate_repetitive_sequence(rng, rng.randint(0, 300)) for _ in range(200)),
    ]
    offsets = counts_to_offsets([len(text) for text in texts])

    actual = find_runs_in_codes(np.array(sum(texts, []), np.int32), offsets, rules)

    expected = [
        (offset + start, *rest)
        for offset, text in zip(offsets, texts)
        for start, *rest in reference_runs(text, rules)
    ]
    assert len(expected) > 300 and list(zip(*actual)) == expected


def test_finds_runs_and_removes_repeats_in_edge_case_rows(spark):
    nested = " ".join(["go " * 6 + "stop"] * 4)
    texts = [
        None,
        "",
        " \t\n",
        "x a b\na  b\ta b a b a y",
        "a A a a a a",
        "a a " * 5,
        nested,
    ]
    extra_df = spark.createDataFrame(
        [(3, texts[3], None, None), (None, "é " * 6, None, None)], DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts).union(extra_df)
    ).withColumnRenamed("lang", "runs")

    assert collect_sorted_tuples(find_periodic_runs(docs_df)) == [
        (None, 6, [(0, 6, 1)], "é"),
        (0, 0, [], ""),
        (1, 0, [], ""),
        (2, 0, [], ""),
        *[(3, 11, [(1, 9, 2)], "x a b y")] * 2,
        (4, 6, [], "a A a a a a"),
        (5, 5, [], texts[5].strip()),
        (6, 28, [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "go stop"),
    ]
    assert queries.summarize_periodic_runs(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        RunThresholds(least_repeats=1)


def test_searches_long_texts_without_truncation(spark):
    pattern = generate_text(3, 50_000)
    texts = [
        "na " * 1_000_000,
        f"{generate_text(4, 200_000)} {' '.join([pattern] * 4)}",
    ]

    assert collect_sorted_tuples(
        find_periodic_runs(documents(spark, texts)), "runs"
    ) == [([(0, 10**6, 1)],), ([(200_000, 200_000, 50_000)],)]


def test_summaries_match_reference_and_break_length_ties_by_earliest_start(
    spark, sample_capture
):
    synthetic_texts = [
        "b " * 8 + "a c " * 4,
        None,
        " ".join(map(str, generate_repetitive_sequence(random.Random(5), 900))),
    ]
    texts = [
        *synthetic_texts,
        *(
            text
            for (text,) in collect_sorted_tuples(
                queries.read(spark, sample_capture, "documents"), "text"
            )
        ),
    ]

    summaries = collect_sorted_tuples(
        queries.summarize_periodic_runs(documents(spark, texts))
    )

    assert summaries[0][1:6] == (2, 0, 8, 1, 8000)
    assert summaries == [
        reference_summary(doc_id, split_words(text))
        for doc_id, text in enumerate(texts)
    ]
