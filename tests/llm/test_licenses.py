"""Tests for license detection, using synthetic files and license notices."""

import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import licenses
from marketlens.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tests.llm.support import (
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(TEMPLATES, 0.6)


@pytest.mark.parametrize(("name", "notice"), TEMPLATES)
def test_detects_every_template_in_header_comment(index, name, notice):
    header = textwrap.indent(textwrap.fill(notice, 70), " * ")
    text = f"/*\n * Copyright 2031 Example Ltd.\n *\n{header}\n */\nint main() {{ return count; }}\n"

    assert index.match_all(pa.array([text]))[0].as_py()["license"] == name


def test_keyword_prefilter_has_no_false_negatives(index):
    for _, notice in TEMPLATES:
        without_keywords = index._cue.sub("|", notice.lower())
        assert max(index.cosines(without_keywords).values(), default=0) < 0.6


def test_matches_reworded_notices_but_not_incidental_keywords(index):
    assert (
        index.match(
            "This work is licensed under the GNU General Public License, version 3."
        )[0]
        == "GPL-3.0"
    )
    assert (
        index.match(f"All rights reserved.\nThis code is {APACHE}")[0] == "Apache-2.0"
    )
    assert (
        index.match(
            "My driving license was released under a cloud by the public prosecutor."
        )
        == (None,) * 3
    )


def test_full_license_files_report_primary_and_bundled_licenses(index):
    def format_paragraphs(name, paragraph_size):
        words = max((text for key, text in TEMPLATES if key == name), key=len).split()
        return "\n\n".join(
            " ".join(words[i : i + paragraph_size])
            for i in range(0, len(words), paragraph_size)
        )

    def make_license_text(*notices):
        parts = ["Copyright 2031 Example Ltd.\nAll rights reserved.", *notices, ""]
        return f"\n\n{generate_text(1, 300)}\n\n".join(parts)

    custom_notice = format_paragraphs("BSD-3-Clause", 30).replace(
        "the copyright holder", "Example Widgets Ltd."
    )
    assert index.match(make_license_text(custom_notice))[2] == ["BSD-3-Clause"]
    for name in (
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MIT",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
    ):
        assert index.match(make_license_text(format_paragraphs(name, 6)))[2] == [name]
    bundle = make_license_text(
        "Apache License\nVersion 2.0, January 2004",
        format_paragraphs("BSD-2-Clause", 30),
        MIT,
    )
    assert index.match(bundle)[::2] == (
        "Apache-2.0",
        ["Apache-2.0", "BSD-2-Clause", "MIT"],
    )


def test_cosine_similarities_match_dense_tfidf_reference(index):
    passages = [
        MIT.upper(),
        f"{APACHE} {APACHE} and more",
        "the GNU Lesser Public License, version 3",
        "unrelated",
    ]
    words = [
        re.findall(r"\d+(?:\.\d+)+|\w+", text.lower())
        for text in [*passages, *(text for _, text in TEMPLATES)]
    ]
    terms = [
        row + [f"{left} {right}" for left, right in zip(row, row[1:])] for row in words
    ]
    counts = np.array(
        [[row.count(term) for term in sorted(set(sum(terms, [])))] for row in terms]
    )
    names = np.array([name for name, _ in TEMPLATES])
    template_counts = counts[len(passages) :]
    doc_freq = sum(template_counts[names == name].any(axis=0) for name in set(names))
    idf = np.where(doc_freq, 1 + np.log((1 + len(set(names))) / (1 + doc_freq)), 1)
    vectors = np.where(counts, 1 + np.log(counts.clip(1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    for passage, expected in zip(passages, vectors @ vectors[len(passages) :].T):
        assert [
            index.cosines(passage)[template_id] for template_id in range(len(names))
        ] == pytest.approx(expected)


def test_files_inherit_from_nearest_license_file(spark):
    files = {
        "LICENSE": (APACHE, "Apache-2.0", "notice", "LICENSE"),
        "top.c": (None, "Apache-2.0", "inherited", "LICENSE"),
        "lib/COPYING.txt": (MIT, "MIT", "notice", "lib/COPYING.txt"),
        "lib/LICENSE": (APACHE, "Apache-2.0", "notice", "lib/LICENSE"),
        "/lib//deep/er/a.c": ("", "MIT", "inherited", "lib/COPYING.txt"),
        "lib/closed/LICENSE": (
            "nothing known",
            licenses.UNKNOWN,
            "notice",
            "lib/closed/LICENSE",
        ),
        "lib/closed/a.c": ("code", licenses.UNKNOWN, "inherited", "lib/closed/LICENSE"),
        "src/license.py": (MIT, "MIT", "notice", "src/license.py"),
        "src/license_check.c": ("code", "Apache-2.0", "inherited", "LICENSE"),
        "library/b.c": ("code", "Apache-2.0", "inherited", "LICENSE"),
        "src/long.c": (
            f"{generate_text(0, 300_000)}\nAll rights reserved.",
            RIGHTS_RESERVED,
            "notice",
            "src/long.c",
        ),
        "src/beside.c": ("code", "Apache-2.0", "inherited", "LICENSE"),
        None: ("code", None, None, None),
    }
    rows = [
        (n or None, path, text) for n, (path, (text, *_)) in enumerate(files.items())
    ]
    files_df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, rows[-1]], "doc_id long, path string, text string"
        )
    )

    actual = collect_sorted_tuples(
        licenses.scan_licenses(files_df),
        "doc_id",
        "path",
        "license",
        "origin",
        "licensed_by",
    )

    expected = [
        (n or None, path, *result)
        for n, (path, (_, *result)) in enumerate(files.items())
    ]
    assert actual == [*expected, expected[-1]]
    assert licenses.scan_licenses(files_df.limit(0)).collect() == []
