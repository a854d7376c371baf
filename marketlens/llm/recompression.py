"""Run-length grammars built by recompression, for longest common extension (LCE) queries.

Two compression steps alternate until one symbol remains. Block compression replaces each run of equal
symbols with a nonterminal for (symbol, count). Pair compression partitions the alphabet into left and
right symbols and replaces each adjacent left-right pair with a nonterminal. Replacements depend only on
neighbouring symbols, so equal substrings compress identically except for a few boundary symbols per
level. Comparing two substrings therefore takes two steps per level, regardless of the match length.

See Jez, "Recompression" (2016), and I, "Longest Common Extensions with Recompression" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import splitmix64, is_run_start

FORWARD, BACKWARD = 1, -1
_LOW_BITS = 32


@dataclass(frozen=True)
class _GrammarLevel:
    """One grammar level: its ``symbols`` and the boundaries (``cuts``) that group them into parent symbols.

    ``rules[n]`` defines nonterminal ``first_name + n``. The high bits hold a symbol, and the low bits
    hold its run length or the second symbol of the pair.
    """

    of_blocks: bool
    symbols: np.ndarray
    cuts: np.ndarray
    first_name: int
    rules: np.ndarray


class Grammar:
    """Grammar for a sequence of non-negative 32-bit symbols. The first and last symbols must be unique."""

    def __init__(self, symbols: np.ndarray):
        self._levels: list[_GrammarLevel] = []
        symbols, next_id = symbols.astype(np.int32), int(symbols.max()) + 1
        while len(symbols) > 1:
            is_block_level = len(self._levels) % 2 == 0
            is_start = (
                is_run_start(symbols)
                if is_block_level
                else _find_pair_boundaries(symbols, seed=len(self._levels))
            )
            boundaries = np.flatnonzero(np.append(is_start, True))
            parents = symbols[boundaries[:-1]]
            sizes = np.diff(boundaries)
            merged_idx = np.flatnonzero(sizes > 1)
            rule_bodies = parents[merged_idx].astype(np.int64) << _LOW_BITS
            rule_bodies |= (
                sizes[merged_idx]
                if is_block_level
                else symbols[boundaries[merged_idx] + 1]
            )
            encoded = pa.array(rule_bodies).dictionary_encode()
            parents[merged_idx] = next_id + np.asarray(encoded.indices)
            self._levels.append(
                _GrammarLevel(
                    is_block_level,
                    symbols,
                    boundaries,
                    next_id,
                    np.asarray(encoded.dictionary),
                )
            )
            symbols = parents
            next_id = next_id + len(encoded.dictionary)
        self.root = int(symbols[0])

    def rules(self) -> dict[int, tuple[tuple[int, ...], int]]:
        """Map each nonterminal to its one or two child symbols and their repeat count."""
        rules = {}
        for level in self._levels:
            for nonterminal, body in enumerate(level.rules.tolist(), level.first_name):
                high, low = divmod(body, 2**_LOW_BITS)
                rules[nonterminal] = (
                    ((high,), low) if level.of_blocks else ((high, low), 1)
                )
        return rules

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int = FORWARD
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct interior positions.

        Position ``i`` is the boundary before symbol ``i``. Each pair ascends the grammar while the next
        symbols match, then descends from the first mismatching level, consuming matching leading children.
        """
        lookahead = 0 if direction == FORWARD else -1
        positions = np.stack([first, second]).astype(np.int64)
        ascending = np.arange(len(first))
        stopped_by_level = []
        for level in self._levels:
            pos = positions[:, ascending]
            is_match = np.equal(*level.symbols[pos + lookahead])
            if level.of_blocks:
                # Seek the next boundary even when already on one: runs of the same symbol may differ in length.
                boundary_idx = (
                    np.searchsorted(level.cuts, pos + lookahead, "right") + lookahead
                )
                steps = np.abs(level.cuts[boundary_idx] - pos).min(axis=0)
            else:
                steps = (level.cuts[np.searchsorted(level.cuts, pos)] != pos).any(
                    axis=0
                )
            pos += direction * steps * is_match
            parent_pos = np.searchsorted(level.cuts, pos)
            can_ascend = is_match & (level.cuts[parent_pos] == pos).all(axis=0)
            positions[:, ascending] = np.where(can_ascend, parent_pos, pos)
            stopped_by_level.append(ascending[~can_ascend])
            if not len(ascending := ascending[can_ascend]):
                break

        descending = ascending
        for level, stopped in reversed(list(zip(self._levels, stopped_by_level))):
            parent_pos = positions[:, descending]
            pos = level.cuts[parent_pos]
            steps = (
                np.abs(level.cuts[parent_pos + direction] - pos).min(axis=0)
                if level.of_blocks
                else 1
            )
            positions[:, descending] = pos + direction * steps * np.equal(
                *level.symbols[pos + lookahead]
            )
            descending = np.concatenate([descending, stopped])
        return direction * (positions[0] - first)


def _find_pair_boundaries(symbols: np.ndarray, seed: int) -> np.ndarray:
    """Return a mask that is False at the second symbol of each pair.

    The alphabet is partitioned by hash, so about a quarter of adjacent pairs are merged.
    """
    is_left = (
        splitmix64(symbols.astype(np.uint64) + np.uint64(seed << _LOW_BITS)) >= 2**63
    )
    return np.append(True, ~is_left[:-1] | is_left[1:])
