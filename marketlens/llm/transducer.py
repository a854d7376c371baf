"""Byte-level BPE implemented as a lazily determinized finite-state transducer.

A token sequence is a valid BPE encoding if and only if every token and every adjacent pair encodes to
itself. A small nondeterministic transducer can therefore do the encoding: at each byte it either
narrows the candidates for the current token, or ends that token and starts on its valid successors.
A deterministic state is the set of active hypotheses. A token is emitted once all hypotheses agree on
it, and the required lookahead depends only on the vocabulary.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import base64
import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

# Input symbol marking the end of a pre-token.
END = 256
START = 0
_ALPHABET_SIZE = END + 1

# (pending tokens, byte prefix of the current token, bitset of candidates for the current token)
Hypothesis = tuple[tuple[int, ...], bytes, int]
# (next state, emitted tokens)
Transition = tuple[int, tuple[int, ...]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary in which each token's ID is also the rank of the merge that produces it.

    ``halves`` maps each token to the pair it is merged from. Single bytes and tokens that are
    unreachable by merges have no entry.
    """

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def compile(cls, ranks: dict[bytes, int]) -> "Merges":
        """Derive each token's merge pair. Raise ValueError if a byte is missing or a token ranks before its parts."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        merge_pairs = {
            rank: last_merge
            for token, rank in ranks.items()
            if (last_merge := _find_last_merge(token, ranks))
        }
        if any(
            part in merge_pairs and part > rank
            for rank, pair in merge_pairs.items()
            for part in pair
        ):
            raise ValueError(
                "A token ranks before one that it is merged from, so no lookahead would be enough."
            )
        return cls(ranks, merge_pairs)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class SuccessorIndex:
    """Index of the tokens that can follow each token in a valid encoding.

    Tokens sharing a prefix are contiguous in byte order. A set of them is stored as an integer bitset,
    where bit 0 is the first token with that prefix.
    """

    def __init__(self, merges: Merges):
        self._halves = merges.halves
        token_bytes = {
            rank: token
            for token, rank in merges.ranks.items()
            if len(token) == 1 or rank in merges.halves
        }
        self.tokens = {token: rank for rank, token in token_bytes.items()}
        offsets, counts = {}, defaultdict(int)
        for offset, token in enumerate(sorted(self.tokens)):
            for length in range(1, len(token) + 1):
                offsets.setdefault(token[:length], offset)
                counts[token[:length]] += 1
        # Map each prefix to the offset of its first token and the bitset of all tokens with that prefix.
        self.beginnings = {
            prefix: (offset, (1 << counts[prefix]) - 1)
            for prefix, offset in offsets.items()
        }
        self._bit = {
            rank: offsets[token] - offsets[token[:1]]
            for rank, token in token_bytes.items()
        }
        self._grown_from = defaultdict(list)
        self._at_seam = defaultdict(list)
        for rank, (left, right) in sorted(merges.halves.items()):
            self._grown_from[left].append(rank)
            self._at_seam[left, token_bytes[right][:1]].append(rank)
        self._torn: dict[int, int] = {}

    def after(self, token: int, first_byte: bytes) -> int:
        """Return the bitset of valid successors of ``token`` that start with ``first_byte``.

        The token's rightmost part grows with each merge. At every stage, no merge ranked before the next
        one may join that part to the successor's leftmost part.
        """
        allowed = self.beginnings[first_byte][1]
        next_rank = math.inf
        while True:
            for merge in self._at_seam.get((token, first_byte), ()):
                if merge < next_rank:
                    allowed &= ~self._torn_by(merge)
            if token not in self._halves:
                return allowed
            next_rank, token = token, self._halves[token][1]

    def _torn_by(self, merge: int) -> int:
        """Return the bitset of tokens whose leftmost part is consumed by ``merge``, which wins ties in rank."""
        if merge not in self._torn:
            right = self._halves[merge][1]
            excluded = 1 << self._bit[right]
            stack = [rank for rank in self._grown_from.get(right, ()) if rank >= merge]
            while stack:
                excluded |= 1 << self._bit[stack[-1]]
                stack += self._grown_from.get(stack.pop(), ())
            self._torn[merge] = excluded
        return self._torn[merge]


class Transducer:
    """Encodes pre-tokens byte by byte. The state cache is cleared and rebuilt on reaching ``max_transitions``."""

    def __init__(self, merges: Merges, max_transitions: int = 2**19):
        self._ranks = merges.ranks
        self._successors = SuccessorIndex(merges)
        self._most_moves = max_transitions
        self._moves: dict[int, Transition] = {}
        self._forget()

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token as token IDs. An exact vocabulary match is a single token, regardless of the merges."""
        if (token_id := self._ranks.get(pre_token)) is not None:
            return [token_id]
        state = START
        ids = []
        get_cached = self._moves.get
        for symbol in (*pre_token, END):
            state, emitted = get_cached(state + symbol) or self.step(state, symbol)
            ids += emitted
        return ids

    def step(self, state: int, symbol: int) -> Transition:
        """Return the transition on a byte or ``END``. The cache may be reset, so only the new state stays valid."""
        if transition := self._moves.get(state + symbol):
            return transition
        hypotheses = self._readings[state // _ALPHABET_SIZE]
        if len(self._moves) >= self._most_moves:
            self._forget()
            state = self._state_of(hypotheses)
        transition = (
            (START, self._closed(hypotheses))
            if symbol == END
            else self._read(hypotheses, bytes([symbol]))
        )
        self._moves[state + symbol] = transition
        return transition

    def _read(self, hypotheses: tuple[Hypothesis, ...], byte: bytes) -> Transition:
        prefixes = self._successors.beginnings
        next_hypotheses = [] if hypotheses else [((), byte, prefixes[byte][1])]
        for pending, prefix, candidates in hypotheses:
            if extended := prefixes.get(prefix + byte):
                if (
                    remaining := candidates >> (extended[0] - prefixes[prefix][0])
                    & extended[1]
                ):
                    next_hypotheses.append((pending, prefix + byte, remaining))
        if (completed := self._closed(hypotheses)) and (
            candidates := self._successors.after(completed[-1], byte)
        ):
            next_hypotheses.append((completed, byte, candidates))
        n_common = 0
        for tokens in zip(*(pending for pending, _, _ in next_hypotheses)):
            if tokens.count(tokens[0]) < len(tokens):
                break
            n_common += 1
        state = self._state_of(
            tuple(
                [
                    (pending[n_common:], prefix, candidates)
                    for pending, prefix, candidates in next_hypotheses
                ]
            )
        )
        return state, next_hypotheses[0][0][:n_common]

    def _closed(self, hypotheses: tuple[Hypothesis, ...]) -> tuple[int, ...]:
        """Return the tokens of the only hypothesis that can end here, or an empty tuple in the start state."""
        for pending, prefix, candidates in hypotheses:
            if candidates & 1 and prefix in self._successors.tokens:
                return (*pending, self._successors.tokens[prefix])
        return ()

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or create a state ID. IDs are spaced so that ``state + symbol`` is a unique transition key."""
        state = self._states.setdefault(
            hypotheses, len(self._readings) * _ALPHABET_SIZE
        )
        if len(self._states) > len(self._readings):
            self._readings.append(hypotheses)
        return state

    def _forget(self) -> None:
        self._moves.clear()
        self._states: dict[tuple[Hypothesis, ...], int] = {(): START}
        self._readings: list[tuple[Hypothesis, ...]] = [()]
