"""Task-local steps of the Jaccard join: build prefix postings, probe posting lists and verify candidates.

A block is a row holding a pivot's shingles (``base``) and a list of ``members``: sets that are
delta-encoded as additions to and removals from the base.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    expand_ranges,
    from_list_array,
    is_run_start,
    offsets_to_row_indices,
    iter_batch_slices,
)

# Limit task memory by capping the pairs materialized at once and the columns per dense matrix product.
_PAIRS_PER_BATCH = 500_000
_COLUMNS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Block:
    """Delta-encoded sets. Each ``changed`` shingle has a member index (``owner``) and a ``sign`` of +1 or -1."""

    base: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    changed: np.ndarray
    owner: np.ndarray
    sign: np.ndarray

    @staticmethod
    def of(row: pa.StructScalar) -> "Block":
        """Build a block from a struct with ``base`` and ``members`` fields."""
        base = np.asarray(row["base"].values)
        members = row["members"].values
        added, added_offsets = from_list_array(members.field("added"))
        removed, removed_offsets = from_list_array(members.field("removed"))
        return Block(
            base,
            np.asarray(members.field("set_id")),
            np.asarray(members.field("copies")),
            len(base) + np.diff(added_offsets) - np.diff(removed_offsets),
            np.append(added, removed),
            np.append(
                offsets_to_row_indices(added_offsets),
                offsets_to_row_indices(removed_offsets),
            ),
            np.repeat([1, -1], [len(added), len(removed)]),
        )

    def gain_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the base's overlap."""
        signs = self.sign * _find(self.changed, shingles)[1]
        return np.bincount(self.owner, signs, len(self.ids)).astype(np.int64)


def _find(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a non-empty sorted array for each value, returning indices and a membership mask."""
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def build_prefix_postings(
    block: Block, shingles: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict:
    """Build postings for the sorted ``shingles`` in any member's prefix, ranking by ascending frequency.

    ``shingles`` lists every shingle shared with other families; unshared ones rank first. Each posting
    holds the minimum ``size`` and maximum suffix length (``rest``) of the members with that prefix shingle.
    """
    order = np.lexsort((shingles, frequencies))
    ranks = np.argsort(order)
    in_base = _find(shingles[order], block.base)[1]
    indices, found = _find(block.changed, shingles)
    min_sizes = np.full(len(order), np.iinfo(np.int64).max)
    max_suffix = np.zeros(len(order), np.int64)
    for batch in iter_batch_slices(
        np.full(len(block.ids), len(order)), _PAIRS_PER_BATCH
    ):
        membership = np.tile(in_base, (len(block.ids[batch]), 1))
        in_batch = found & (block.owner >= batch.start) & (block.owner < batch.stop)
        membership[block.owner[in_batch] - batch.start, ranks[indices[in_batch]]] = (
            block.sign[in_batch] > 0
        )
        suffix_len = membership[:, ::-1].cumsum(axis=1)[:, ::-1]
        size = block.sizes[batch, None]
        in_prefix = membership & (100 * suffix_len >= percent * size)
        min_sizes = np.minimum(
            min_sizes, np.where(in_prefix, size, min_sizes).min(axis=0)
        )
        max_suffix = np.maximum(max_suffix, (suffix_len * in_prefix).max(axis=0))
    return {
        "shingle": shingles[order][max_suffix > 0],
        "size": min_sizes[max_suffix > 0],
        "rest": max_suffix[max_suffix > 0],
    }


def probe_posting_lists(entries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate unit pairs from ``(cell, indexed, unit, size, reach)`` entries.

    ``cell`` identifies a posting list, and ``reach`` is the largest match size the positional filter
    allows. A list's indexed entries are grouped into one block per size and sorted by position. A probe
    scans only blocks whose set size exceeds neither its own size nor its reach, stopping in each at the
    first entry that fails the filter. A passage shared by many dissimilar documents thus yields no pairs.
    """
    cells = np.unique(np.asarray(entries["cell"]), return_inverse=True)[1]
    is_indexed, units, sizes, size_limits = (
        np.asarray(entries[name]) for name in ("indexed", "unit", "size", "reach")
    )
    stride = int(max(sizes.max(), size_limits.max())) + 1
    index = np.flatnonzero(is_indexed)
    probes = np.flatnonzero(~is_indexed)
    index = index[np.lexsort((-size_limits[index], sizes[index], cells[index]))]
    is_block_start = is_run_start(cells[index], sizes[index])
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (cells * stride + sizes)[index[block_starts]]
    position_keys = is_block_start.cumsum() * stride - size_limits[index]
    first_block = np.searchsorted(block_keys, cells[probes] * stride)
    end_block = np.searchsorted(
        block_keys, (cells * stride + np.minimum(sizes, size_limits))[probes], "right"
    )
    for probe_batch in iter_batch_slices(end_block - first_block, _PAIRS_PER_BATCH):
        probe_idx, blocks = expand_ranges(
            first_block[probe_batch], (end_block - first_block)[probe_batch]
        )
        probe_idx = probes[probe_batch][probe_idx]
        starts = block_starts[blocks]
        counts = (
            np.searchsorted(
                position_keys, (blocks + 1) * stride - sizes[probe_idx], "right"
            )
            - starts
        )
        for pair_batch in iter_batch_slices(counts, _PAIRS_PER_BATCH):
            scan_idx, match_idx = expand_ranges(starts[pair_batch], counts[pair_batch])
            left = units[probe_idx[pair_batch][scan_idx]]
            right = units[index[match_idx]]
            yield np.minimum(left, right)[left != right], np.maximum(left, right)[
                left != right
            ]


def overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute pairwise intersection sizes between the members of two blocks.

    Only the two bases are intersected in full. Member overlaps are derived from the deltas:
    for indicator vectors x = P + d and y = Q + e, x.y = P.Q + d.Q + P.e + d.e.
    """
    base_overlap = _find(left.base, right.base)[1].sum()
    result = base_overlap + left.gain_on(right.base)[:, None] + right.gain_on(left.base)
    changed_in_both = np.intersect1d(left.changed, right.changed)
    for start in range(0, len(changed_in_both), _COLUMNS_PER_BATCH):
        columns = changed_in_both[start : start + _COLUMNS_PER_BATCH]
        result += (
            _build_difference_matrix(left, columns)
            @ _build_difference_matrix(right, columns).T
        ).astype(np.int64)
    return result


def _build_difference_matrix(block: Block, columns: np.ndarray) -> np.ndarray:
    indices, found = _find(block.changed, columns)
    matrix = np.zeros((len(block.ids), len(columns)), np.float32)
    matrix[block.owner[found], indices[found]] = block.sign[found]
    return matrix


def summarize_links(left: Block, right: Block, percent: int) -> dict:
    """Return ``set_id``, ``n_links`` and ``root`` for each member linked to the other block.

    Individual links are not emitted. Instead, members of the same connected component share a root.
    """
    overlap = overlaps(left, right)
    adjacency = 100 * overlap >= percent * (left.sizes[:, None] + right.sizes - overlap)
    left_roots, right_roots = _find_component_roots(adjacency, left.ids)
    if left.ids[0] in right.ids:
        ids = left.ids
        counts = adjacency @ right.copies - left.copies
        roots = left_roots
    else:
        ids = np.append(left.ids, right.ids)
        roots = np.append(left_roots, right_roots)
        counts = np.append(adjacency @ right.copies, left.copies @ adjacency)
    return {
        "set_id": ids[counts > 0],
        "n_links": counts[counts > 0],
        "root": roots[counts > 0],
    }


def _find_component_roots(
    adjacency: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label the rows and columns of a bipartite adjacency matrix with their component's root row ID."""
    row_roots = ids.copy()
    column_roots = np.zeros(adjacency.shape[1], np.int64)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = np.ones(adjacency.shape[1], bool)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root = ids[rows[0]]
        while len(rows):
            row_roots[rows], unvisited_rows[rows] = root, False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            column_roots[columns], unvisited_columns[columns] = root, False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return row_roots, column_roots
