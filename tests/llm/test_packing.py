import random
from collections import defaultdict
from itertools import permutations

import pytest

from marketlens.llm import packing, queries
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns

ITEM_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
RULES = packing.PackingConstraints(
    capacity=100, most_sources=2, apart=(("a", "b"), ("c", "c"))
)


def fits_in_bin(chunks, constraints):
    clusters = [cluster for _, cluster, _ in chunks if cluster is not None]
    sources = [source for _, _, source in chunks]
    return (
        sum(size for size, _, _ in chunks) <= constraints.capacity
        and len(clusters) == len(set(clusters))
        and len(set(sources)) <= constraints.most_sources
        and not set(permutations(sources, 2)) & set(constraints.apart)
    )


def collect_validated_bins(rows, constraints):
    """Group chunks by bin, asserting that their offsets are contiguous and all constraints hold."""
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert row.bin_offset == sum(size for size, _, _ in bins[row.bin_id])
        bins[row.bin_id].append((row.n_tokens, row.cluster, row.source))
    assert all(fits_in_bin(chunks, constraints) for chunks in bins.values())
    return bins


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_assigns_each_chunk_to_fullest_feasible_bin(seed):
    rng = random.Random(seed)
    chunks = [
        (rng.randint(0, 60), rng.choice([None, 1, 1, 2, n]), rng.choice("abcd"))
        for n in range(300)
    ]
    chunks.sort(key=lambda chunk: -chunk[0])
    bins = []

    for chunk, placement in zip(
        chunks, packing.pack_best_fit(chunks, RULES), strict=True
    ):
        feasible_bins = [
            (-sum(c[0] for c in contents), n)
            for n, contents in enumerate(bins)
            if fits_in_bin([*contents, chunk], RULES)
        ]
        neg_offset, bin_id = min(feasible_bins, default=(0, len(bins)))
        assert placement == (bin_id, -neg_offset)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(chunk)


def test_packs_edge_case_rows_regardless_of_input_order(spark):
    edge_cases = [
        (0, None, None, None),
        (1, 0, "a", 5),
        (2, -3, "a", 5),
        (None, 7, "b", None),
        (3, 100, "d", 6),
    ]
    same_cluster = [(10 + n, 10, "a", 9) for n in range(90)]
    items_df = with_conflicting_columns(
        spark.createDataFrame(
            [*edge_cases, *edge_cases, (4, 100_050, "d", 7), *same_cluster], ITEM_SCHEMA
        )
    )

    packed_df = packing.pack_sequences(items_df, RULES, shard_pieces=300)

    rows = packed_df.collect()
    assert (
        len(collect_validated_bins(rows, RULES)) >= 1_000 + 90
        and len(rows) == 5 + 1_001 + 90
    )
    long_doc_chunks = sorted(
        (row.piece, row.first_token, row.n_tokens) for row in rows if row.doc_id == 4
    )
    assert long_doc_chunks == [
        (n, 100 * n, 100 if n < 1_000 else 50) for n in range(1_001)
    ]
    assert collect_sorted_tuples(
        packing.pack_sequences(items_df.repartition(3), RULES, shard_pieces=300)
    ) == collect_sorted_tuples(packed_df)
    assert packing.pack_sequences(items_df.limit(0)).collect() == []


def test_packs_sample_documents_with_high_utilization(spark, sample_capture):
    rows = queries.packed_documents(spark, sample_capture).collect()
    token_counts = queries.document_token_counts(spark, sample_capture).collect()

    bins = collect_validated_bins(rows, packing.PackingConstraints())
    total_tokens = sum(row.n_tokens for row in rows)
    assert (
        total_tokens
        == sum(row.n_tokens for row in token_counts)
        > 0.97 * 4096 * len(bins)
    )
    assert {row.doc_id for row in rows} == {row.doc_id for row in token_counts}
