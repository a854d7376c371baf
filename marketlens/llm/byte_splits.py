"""Vectorized pre-tokenization for byte-level BPE."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from marketlens.llm.texts import to_byte_buffer, to_code_points

# Pre-tokenization regex for the rank files. ``find_pre_token_offsets`` computes the start offsets of its matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# Letters and numbers added after Unicode 16, which tiktoken does not classify as such.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# A space followed by non-whitespace always starts a pre-token. The excluded bytes can start a whitespace character.
_SAFE_SPLIT_PATTERN = re.compile(rb" [^\x09-\x0d \xc2\xe1-\xe3]")


def character_classes() -> np.ndarray:
    """Build a lookup table mapping each code point to ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for hex_range in _NEWER_UNICODE_RANGES.split():
        first, _, last = hex_range.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = OTHER
    return char_classes


def find_pre_token_offsets(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in the concatenated texts, plus the final end offset."""
    code_points, offsets = to_code_points(texts)
    class_ids = char_classes[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= class_ids[1:] != class_ids[:-1]
    # Split off the last character of a whitespace run. A plain space becomes the prefix of the next pre-token.
    is_last_whitespace = (
        (class_ids[:-1] == SPACE) & (class_ids[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = to_byte_buffer(texts)[0]
    is_start_byte = np.zeros(len(data) + 1, bool)
    is_start_byte[np.append(data & 0xC0 != 0x80, True)] = is_start
    return np.flatnonzero(is_start_byte)


def segment_offsets(
    data: np.ndarray, offsets: np.ndarray, segment_bytes: int
) -> np.ndarray:
    """Return ``offsets`` with long texts split at pre-token boundaries roughly every ``segment_bytes`` bytes."""
    split_offsets = []
    for start, end in pairwise(offsets.tolist()):
        while end - start > segment_bytes and (
            match := _SAFE_SPLIT_PATTERN.search(data.data, start + segment_bytes, end)
        ):
            split_offsets.append(start := match.start())
    return np.union1d(offsets, np.array(split_offsets, np.int64))
