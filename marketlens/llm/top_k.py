"""Exact top-k search by integer inner product, using MaxScore pruning.

Vector components are treated as terms, and a shard's columns as their posting lists. Each query term
has an upper bound on its score contribution within the shard. Once k results are known, terms whose
combined bounds stay below the k-th score are non-essential: they cannot put a row in the top k on
their own. Only the essential posting lists are traversed. The others are probed term by term, and
only for rows that are still competitive. The per-shard results are then merged.

Rows and queries are both partitioned into bounded blocks, so neither has to fit in one task. Each side is
shuffled once per block of the other, so a task receives many queries and processes them in batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    expand_ranges,
    from_list_array,
    is_run_start,
    iter_batch_slices,
)
from marketlens.llm.tables import num_partitions_for, stored

# Maximum rows scanned in a shard before updating query thresholds and recomputing the essential terms.
ROWS_PER_STEP = 1024
# Query batch size within a shard. Each step holds a partial score for every (query, row) pair.
QUERIES_AT_ONCE = 1024
# Approximate cost of visiting one posting for one query, measured in matrix product cells.
_CELLS_PER_VISIT = 256
_VISITS_AT_ONCE = 2**20
# Inner products of vectors below this squared norm cannot overflow int64. Vectors with larger norms are
# scored separately with arbitrary-precision integers.
_LONGEST_SQUARED = 2.0**62
_LARGEST_DOUBLE = float(np.finfo(np.float64).max)
# Enough bytes to hold any inner product of doubles.
_WIDE_BYTES = 264
_NO_THRESHOLD = np.iinfo(np.int64).min
_NOTHING = (np.empty(0, np.int64),) * 3
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "wide": pa.binary(),
    }
)
_RESULT = "query_id long, vec_id long, score long, wide binary"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` rows to ``(vec_id, vector)`` with components ``floor(scale * x)``.

    Rows are dropped if the ID or vector is null, or any component is null or non-finite. Components are
    stored as doubles, which represent these integers exactly at any magnitude. Rows are deduplicated by
    ID, keeping the lexicographically largest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, NaN and infinity all fail this comparison.
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall(scaled, lambda x: F.abs(x) <= _LARGEST_DOUBLE)
    )
    floored = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )
    vectors = valid.select(F.col("vec_id").cast("long"), floored.alias("vector"))
    return stored(
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 32_768,
    block_queries: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``(query_id, rank, vec_id, score)``.

    Both inputs must be in the format returned by ``quantize_embeddings``. A query never matches the row with
    its own ID. Ties are broken by ascending ID. Shorter vectors are zero-padded. Scores that overflow
    int64 are ranked exactly but returned as null. If either input is empty, the result is empty.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = num_partitions_for(vectors.count(), shard_rows)
    n_blocks = max(
        num_partitions_for(queries.count(), block_queries),
        num_partitions_for(parallelism, n_shards),
    )

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_tile(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _search_tile(rows, query_rows, k)

    rows = vectors.select(
        "vec_id",
        "vector",
        hash_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    # Re-alias the query columns: if both sides share columns from one table, Spark may prune the right side's.
    query_cols = (F.col(name).alias(name) for name in ("vec_id", "vector"))
    query_rows = queries.select(
        *query_cols,
        explode_buckets(n_shards).alias("shard"),
        hash_bucket(n_blocks).alias("block"),
    )
    hits = (
        rows.groupBy("shard", "block")
        .cogroup(query_rows.groupBy("shard", "block"))
        .applyInArrow(search_tile, _RESULT)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("wide"), "vec_id"
        )
    )
    score = F.when(F.col("wide").isNull(), F.col("score")).alias("score")
    return hits.select("query_id", rank.alias("rank"), "vec_id", score).filter(
        F.col("rank") <= k
    )


def _search_tile(rows: pa.Table, query_rows: pa.Table, k: int) -> pa.Table:
    """Return candidates that include one shard's top ``k`` rows for each query in a block."""
    if not len(rows) or not len(query_rows):
        return _FOUND.empty_table()
    rows = rows.sort_by("vec_id")
    ids = np.asarray(rows["vec_id"])
    query_ids = np.asarray(query_rows["vec_id"])
    matrix, queries = _to_matrices(rows["vector"], query_rows["vector"])
    is_safe_row, is_safe_query = (
        np.einsum("ij,ij->i", side, side) < _LONGEST_SQUARED
        for side in (matrix, queries)
    )
    postings = matrix[is_safe_row].astype(np.int64)
    safe_query_idx = np.flatnonzero(is_safe_query)
    tables = [
        _brute_force_top_k(
            ids[~is_safe_row],
            matrix[~is_safe_row],
            query_ids[safe_query_idx],
            queries[safe_query_idx],
            k,
        ),
        _brute_force_top_k(
            ids, matrix, query_ids[~is_safe_query], queries[~is_safe_query], k
        ),
    ]
    for batch in (
        safe_query_idx[start : start + QUERIES_AT_ONCE]
        for start in range(0, len(safe_query_idx), QUERIES_AT_ONCE)
    ):
        hits = _scan_top_k(
            ids[is_safe_row],
            postings,
            query_ids[batch],
            queries[batch].astype(np.int64),
            k,
        )
        tables.append(
            pa.table([*hits, pa.nulls(len(hits[0]), pa.binary())], schema=_FOUND)
        )
    return pa.concat_tables(tables)


def _brute_force_top_k(
    ids: np.ndarray,
    matrix: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> pa.Table:
    """Compute the top ``k`` with arbitrary precision. Scores beyond int64 are clamped and ordered by ``wide``."""
    to_python_int, hits = np.frompyfunc(int, 1, 1), []
    if len(ids) and len(query_ids):
        postings = to_python_int(matrix)
        for query_id, query in zip(query_ids.tolist(), queries):
            candidates = [
                (-score, vec_id)
                for vec_id, score in zip(ids.tolist(), postings @ to_python_int(query))
                if vec_id != query_id
            ]
            for neg_score, vec_id in sorted(candidates)[:k]:
                wide = (
                    (2 ** (8 * _WIDE_BYTES - 1) - neg_score).to_bytes(_WIDE_BYTES)
                    if abs(neg_score) >= 2**63
                    else None
                )
                hits.append(
                    dict(
                        zip(
                            _FOUND.names,
                            (
                                query_id,
                                vec_id,
                                max(-(2**63), min(-neg_score, 2**63 - 1)),
                                wide,
                            ),
                        )
                    )
                )
    return pa.Table.from_pylist(hits, _FOUND)


def _scan_top_k(
    ids: np.ndarray,
    matrix: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``k`` by scanning in ascending ID order, so later rows must strictly beat the k-th score."""
    top_hits = _NOTHING
    thresholds = np.full(len(queries), _NO_THRESHOLD)
    start = 0
    while start < len(ids):
        # Start with small steps because the first one has no threshold for pruning.
        step = slice(start, start + min(ROWS_PER_STEP, max(start, 4 * k)))
        query_idx, row_idx, scores = max_score_search(queries, matrix[step], thresholds)
        not_self = ids[step][row_idx] != query_ids[query_idx]
        new_hits = (query_idx[not_self], ids[step][row_idx[not_self]], scores[not_self])
        query_idx, hit_ids, scores = map(np.concatenate, zip(top_hits, new_hits))
        order = np.lexsort((hit_ids, -scores, query_idx))
        run_starts = np.flatnonzero(is_run_start(query_idx[order]))
        counts = np.minimum(np.diff(run_starts, append=len(order)), k)
        top_hits = tuple(
            column[order[expand_ranges(run_starts, counts)[1]]]
            for column in (query_idx, hit_ids, scores)
        )
        kth_idx = order[run_starts[counts == k] + k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        start = step.stop
    return query_ids[top_hits[0]], top_hits[1], top_hits[2]


def max_score_search(
    queries: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query indices, row indices, scores) for all pairs that score above the query's threshold."""
    weights = queries.astype(np.float64)
    postings = rows.astype(np.float64)
    bounds = np.maximum(
        weights * postings.max(axis=0), weights * postings.min(axis=0)
    ).clip(0)
    # Sort each query's terms by ascending upper bound. The first j terms contribute at most the sum of their
    # bounds, and at most their norm times the row's norm (Cauchy-Schwarz); the latter matters for dense vectors.
    term_order = np.argsort(bounds, axis=1)
    sorted_weights = np.take_along_axis(queries, term_order, axis=1)
    prefix_bounds = _round_up_bounds(
        _running(np.take_along_axis(bounds, term_order, axis=1))
    )
    prefix_norms = _round_up_bounds(
        np.sqrt(_running(sorted_weights.astype(np.float64) ** 2))
    )
    row_norms = np.linalg.norm(postings, axis=1)
    n_non_essential = (prefix_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)

    essential_weights = queries * (
        np.argsort(term_order, axis=1) >= n_non_essential[:, None]
    )
    # float64 is much faster, and is exact as long as no sum can reach 2^53.
    fits_float64 = prefix_norms[:, -1].max() * row_norms.max() < 2.0**52
    partial_scores = score_posting_lists(
        essential_weights, rows, np.float64 if fits_float64 else np.int64
    )

    def is_competitive(
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        scores: np.ndarray,
        remaining: np.ndarray,
    ) -> np.ndarray:
        max_gain = np.minimum(
            prefix_bounds[query_idx, remaining],
            prefix_norms[query_idx, remaining] * row_norms[row_idx],
        )
        return scores + np.ceil(max_gain).astype(np.int64) > thresholds[query_idx]

    all_query_idx = np.arange(len(queries))[:, None]
    all_row_idx = np.arange(len(rows))
    query_idx, row_idx = np.nonzero(
        is_competitive(
            all_query_idx, all_row_idx, partial_scores, n_non_essential[:, None]
        )
    )
    scores, remaining = partial_scores[query_idx, row_idx], n_non_essential[query_idx]
    hits = [
        (query_idx[remaining == 0], row_idx[remaining == 0], scores[remaining == 0])
    ]
    while remaining.any():
        query_idx, row_idx, scores, remaining = (
            column[remaining > 0] for column in (query_idx, row_idx, scores, remaining)
        )
        remaining -= 1
        scores += (
            sorted_weights[query_idx, remaining]
            * rows[row_idx, term_order[query_idx, remaining]]
        )
        is_candidate = is_competitive(query_idx, row_idx, scores, remaining)
        query_idx, row_idx, scores, remaining = (
            column[is_candidate] for column in (query_idx, row_idx, scores, remaining)
        )
        hits.append(
            (query_idx[remaining == 0], row_idx[remaining == 0], scores[remaining == 0])
        )
    return tuple(map(np.concatenate, zip(*hits)))


def score_posting_lists(
    queries: np.ndarray, rows: np.ndarray, exact_dtype: type
) -> np.ndarray:
    """Score every (query, row) pair, using only the posting lists of terms with a nonzero query weight.

    Short lists are traversed posting by posting. Long lists shared by many queries use one matrix product.
    """
    visits = np.count_nonzero(queries, axis=0) * np.count_nonzero(rows, axis=0)
    is_dense = visits * _CELLS_PER_VISIT > len(queries) * len(rows)
    scores = (
        queries[:, is_dense].astype(exact_dtype)
        @ rows[:, is_dense].astype(exact_dtype).T
    ).astype(np.int64)
    sparse_terms = np.flatnonzero((visits > 0) & ~is_dense)
    for span in iter_batch_slices(visits[sparse_terms], _VISITS_AT_ONCE):
        weights = queries[:, sparse_terms[span]]
        postings = rows[:, sparse_terms[span]].T
        (query_idx, terms), (posting_terms, row_idx) = np.nonzero(weights), np.nonzero(
            postings
        )
        offsets = np.searchsorted(posting_terms, np.arange(len(postings) + 1))
        weight_idx, posting_idx = expand_ranges(offsets[terms], np.diff(offsets)[terms])
        np.add.at(
            scores,
            (query_idx[weight_idx], row_idx[posting_idx]),
            weights[query_idx, terms][weight_idx]
            * postings[posting_terms, row_idx][posting_idx],
        )
    return scores


def _running(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums of each row, with a leading zero."""
    return np.pad(values, ((0, 0), (1, 0))).cumsum(axis=1)


def _round_up_bounds(bounds: np.ndarray) -> np.ndarray:
    """Inflate upper bounds slightly to allow for floating-point rounding error."""
    return bounds * (1 + 1e-9)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    ragged = [from_list_array(column) for column in columns]
    width = max(1, *(np.diff(offsets).max() for _, offsets in ragged))
    matrices = [np.zeros((len(offsets) - 1, width)) for _, offsets in ragged]
    for matrix, (values, offsets) in zip(matrices, ragged):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
