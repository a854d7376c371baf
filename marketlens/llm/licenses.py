"""Detect the licence of each file in a directory tree.

Passages of a file (lines, paragraphs, consecutive paragraphs and the full text) are compared with licence
templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. A file without its own
notice inherits from the licence file in the nearest ancestor directory that has one, found by joining
directories to their ancestor paths. File contents are read once and never shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from marketlens.llm.tables import join_salted
from marketlens.llm.texts import map_text_slices, sanitize_text
from marketlens.session import materialize

# Matches LICENSE, COPYING.LESSER or licence-2.0.txt, for example, but not license.py.
_LICENSE_EXTENSIONS = r"\d+|txt|md|rst|html|lib|lesser|apache|bsd|gpl|mit"
LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)(un)?(licen[sc]e|copying)([-_][^/.]*)?(\.({_LICENSE_EXTENSIONS}))*$"
)
# Licence reported for a licence file that matches no template.
UNKNOWN = "unknown"
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|\w+")
_STOP_WORDS = frozenset(
    "a and any are as at be by can for from if in into is it its may not of on or that the this to was with you".split()
)
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("score", pa.float64()),
        ("licenses", pa.list_(pa.string())),
    ]
)


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Return ``(doc_id, path, license, score, origin, licensed_by, licenses)`` per ``(doc_id, path, text)`` row.

    ``origin`` is "notice" or "inherited", and ``licensed_by`` is the path of the file containing the notice.
    ``licenses`` lists every licence in that file in order of appearance. ``license`` is the first, since a
    file states its own licence before those of bundled code. All five are null if no licence is found. A
    notice matches if its cosine similarity is at least ``threshold``, regardless of its position or the text
    length; "all rights reserved" is used only if nothing else matches. If a directory has several licence
    files, the highest-scoring one is inherited. Ties go to the alphabetically last licence, then path.

    A null or empty text has no notice. Rows with a null path take no part in inheritance. A licence file
    that matches no template is reported as ``UNKNOWN`` with a score of 0, which blocks inheritance from
    ancestor directories. Duplicate rows and rows with a null id each produce a result, and empty input
    produces empty output. Other columns are ignored.
    """
    index = TemplateIndex(templates, threshold)

    @F.arrow_udf("license string, score double, licenses array<string>")
    def match_licenses(texts: pa.Array) -> pa.Array:
        return map_text_slices(index.match_all, texts)

    # Normalise the directory to "/a/b/", collapsing repeated slashes; the root is "/".
    abs_path = F.regexp_replace(F.concat(F.lit("/"), F.col("path")), "/+", "/")
    directory = F.left(
        abs_path, F.length(abs_path) - F.length(F.substring_index(abs_path, "/", -1))
    ).alias("directory")
    matched_df = files_df.select(
        "doc_id",
        "path",
        directory,
        match_licenses(sanitize_text("text")).alias("match"),
    )
    notice = F.struct(
        F.coalesce("match.score", F.lit(0.0)).alias("score"),
        F.coalesce("match.license", F.lit(UNKNOWN)).alias("license"),
        F.col("path").alias("licensed_by"),
        F.coalesce("match.licenses", F.lit([UNKNOWN])).alias("licenses"),
    )
    has_notice = F.col("match.license").isNotNull() | F.col("path").rlike(
        LICENSE_FILE_PATTERN
    )
    scanned_df = materialize(
        matched_df.select(
            "doc_id", "path", "directory", F.when(has_notice, notice).alias("own")
        )
    )
    resolved = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "notice").when(
        F.col("inherited").isNotNull(), "inherited"
    )
    return join_salted(
        scanned_df,
        _resolve_directory_licenses(scanned_df),
        "directory",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["score"].alias("score"),
        origin.alias("origin"),
        resolved["licensed_by"].alias("licensed_by"),
        resolved["licenses"].alias("licenses"),
    )


def _resolve_directory_licenses(scanned_df: DataFrame) -> DataFrame:
    """Return ``(directory, inherited)`` for each directory with a licence file in it or in an ancestor."""
    license_files_df = scanned_df.filter(
        F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE_PATTERN)
    )
    declared_df = license_files_df.groupBy(F.col("directory").alias("ancestor")).agg(
        F.max("own").alias("declared")
    )
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(1), F.size(parts) - 1)
    ancestors = F.transform(
        depths,
        lambda depth: F.concat(F.array_join(F.slice(parts, 1, depth), "/"), F.lit("/")),
    )
    ancestors_df = (
        scanned_df.select("directory")
        .dropna()
        .distinct()
        .select("directory", F.explode(ancestors).alias("ancestor"))
    )
    # Salt the join: top-level directories are ancestors of all the others, so the join key is heavily skewed.
    candidates_df = join_salted(ancestors_df, declared_df, "ancestor", "directory")
    return candidates_df.groupBy("directory").agg(
        F.max_by("declared", F.length("ancestor")).alias("inherited")
    )


class TemplateIndex:
    """Inverted index of licence templates, with terms weighted by IDF across licences."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        self._threshold = threshold
        self._licenses = [name for name, _ in templates]
        counts = [_count_terms(text) for _, text in templates]
        doc_freqs = Counter(
            term
            for term, _ in {
                (t, name) for name, terms in zip(self._licenses, counts) for t in terms
            }
        )
        num_licenses = len(set(self._licenses))
        self._idf = {
            term: 1 + math.log((1 + num_licenses) / (1 + count))
            for term, count in doc_freqs.items()
        }
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self._masses = [
            math.hypot(*self._weights(terms).values()) ** 2 for terms in counts
        ]
        self._longest = max(
            (len(_WORD_PATTERN.findall(text)) for _, text in templates), default=0
        )
        prefilter_terms: set[str] = set()
        for template_id, terms in enumerate(counts):
            vector = self._vector(terms)
            for term, weight in vector.items():
                self._postings[term].append((template_id, weight))
            prefilter_terms |= _select_prefilter_terms(vector, threshold)
        patterns = (
            r"\W+".join(map(re.escape, ngram.split()))
            for ngram in sorted(prefilter_terms)
        )
        self._cue = re.compile(rf"\b(?:{'|'.join(patterns)})\b", re.ASCII)

    def match_all(self, texts: pa.Array) -> pa.Array:
        """Return the best match for each text, or nulls. Texts with no prefilter term cannot match and are skipped."""
        matches = [(None, None, None)] * len(texts)
        for row in np.flatnonzero(
            np.asarray(
                pc.match_substring_regex(texts, self._cue.pattern, ignore_case=True)
            )
        ):
            matches[row] = self.match(texts[row].as_py())
        return pa.array(matches, _MATCH_TYPE)

    def match(self, text: str) -> tuple[str | None, float | None, list[str] | None]:
        """Return the first licence in the text, its best cosine similarity, and all licences found.

        One notice may contain another, as the BSD variants do. Overlapping matches are therefore ranked by
        matched minus unmatched template weight; similarity alone would always favour the shorter template.
        """
        lines = text.lower().split("\n")
        cache = {}
        candidates = []
        for first, last, passage in self._passages(lines):
            if passage not in cache:
                cache[passage] = [
                    pair
                    for pair in self.cosines(passage).items()
                    if pair[1] >= self._threshold
                ]
            for template_id, cosine in cache[passage]:
                name, net_weight = self._licenses[template_id], round(
                    (2 * cosine**2 - 1) * self._masses[template_id], 6
                )
                candidates.append(
                    (
                        name != RIGHTS_RESERVED,
                        net_weight,
                        name,
                        first,
                        last,
                        round(min(cosine, 1.0), 9),
                    )
                )
        is_covered = np.zeros(len(lines), bool)
        notices = []
        for is_license, _, name, first, last, cosine in sorted(
            candidates, reverse=True
        ):
            if (is_license or not notices) and not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                notices.append((first, name, cosine))
        if not (names := list(dict.fromkeys(name for _, name, _ in sorted(notices)))):
            return None, None, None
        return (
            names[0],
            max(cosine for _, name, cosine in notices if name == names[0]),
            names,
        )

    def cosines(self, passage: str) -> dict[int, float]:
        """Return the cosine similarity to each template that shares a term with the passage."""
        similarities: dict[int, float] = defaultdict(float)
        for term, weight in self._vector(_count_terms(passage)).items():
            for template_id, template_weight in self._postings.get(term, ()):
                similarities[template_id] += weight * template_weight
        return similarities

    def _passages(self, lines: list[str]) -> Iterator[tuple[int, int, str]]:
        """Yield (first line, last line, text) for the full text and lines and paragraph windows with a prefilter term.

        A window grows until it has more words than the longest template.
        """
        yield 0, len(lines) - 1, "\n".join(lines)
        blocks = groupby(
            range(len(lines)),
            lambda line_no: bool(_WORD_PATTERN.search(lines[line_no])),
        )
        paragraphs = [list(line_nos) for has_words, line_nos in blocks if has_words]
        for start, paragraph in enumerate(paragraphs):
            if not (
                matching_lines := [
                    line_no for line_no in paragraph if self._cue.search(lines[line_no])
                ]
            ):
                continue
            yield from (
                (line_no, line_no, lines[line_no]) for line_no in matching_lines
            )
            # Code may follow a header with no blank line, so also try just the lines that pass the prefilter.
            yield matching_lines[0], matching_lines[-1], "\n".join(
                lines[line_no] for line_no in matching_lines
            )
            for end in range(start, len(paragraphs)):
                window = "\n".join(lines[paragraph[0] : paragraphs[end][-1] + 1])
                yield paragraph[0], paragraphs[end][-1], window
                if len(_WORD_PATTERN.findall(window)) > self._longest:
                    break

    def _weights(self, counts: Counter) -> dict[str, float]:
        """Return TF-IDF weights. Out-of-vocabulary terms get an IDF of 1, the same as terms in every template."""
        return {
            term: (1 + math.log(count)) * self._idf.get(term, 1)
            for term, count in counts.items()
        }

    def _vector(self, counts: Counter) -> dict[str, float]:
        """Return the L2-normalised TF-IDF vector."""
        weights = self._weights(counts)
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _count_terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(text.lower())
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])


def _select_prefilter_terms(vector: dict[str, float], threshold: float) -> set[str]:
    """Select template terms such that a passage with none of them cannot reach the similarity threshold.

    Terms least likely to occur in other text are selected first: content words, then bigrams.
    """

    def rarity_key(term: str) -> tuple:
        return (
            not _STOP_WORDS.issuperset(term.split()),
            len(term) > 2,
            " " not in term,
            len(term),
            term,
        )

    remaining, selected = dict(vector), set()
    while remaining and math.hypot(*remaining.values()) >= threshold:
        rarest = max(remaining, key=rarity_key)
        selected.add(rarest)
        remaining = {
            term: weight
            for term, weight in remaining.items()
            if rarest != term and rarest not in term.split()
        }
    return selected
