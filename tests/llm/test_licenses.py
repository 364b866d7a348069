"""Tests for license matching and inheritance on a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import TextGenerator, to_multiset
from tests.sample_data import create_df
from vouchline.llm.license_templates import HEADERS, ALL_RIGHTS_RESERVED, TEMPLATES
from vouchline.llm.licenses import UNKNOWN_LICENSE, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"
PROSE = TextGenerator(6).prose(200)
SINGLE_LINE_PROSE = " ".join(PROSE.split())
BSD_HEADER = f"All rights reserved.\n\n{HEADERS['BSD-3-Clause']}"


def format_as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text), "# ")


# (path, text, expected license, expected origin, expected path of the file that declares the license)
FILE_TREE_CASES = [
    (
        "a/LICENSE",
        f"Copyright (c) Nobody\n\n{textwrap.fill(HEADERS['MIT'])}",
        "MIT",
        "license_file",
        "a/LICENSE",
    ),
    ("a/main.py", PROSE, "MIT", "inherited", "a/LICENSE"),
    ("/a/./x//y/empty.txt", None, "MIT", "inherited", "a/LICENSE"),
    ("a/license.py", "def check_license(): pass", "MIT", "inherited", "a/LICENSE"),
    (
        "a/gnu.py",
        f"# Tool\n#\n{format_as_comment(HEADERS['GPL-2.0'])}\n\n{PROSE}",
        "GPL-2.0",
        "notice",
        "a/gnu.py",
    ),
    (
        "a/less.py",
        format_as_comment(HEADERS["LGPL-3.0"]),
        "LGPL-3.0",
        "notice",
        "a/less.py",
    ),
    (
        "a/tag.c",
        "// SPDX-License-Identifier: MPL-2.0\nint x;",
        "MPL-2.0",
        "notice",
        "a/tag.c",
    ),
    (
        "a/long.txt",
        f"{PROSE * 300}\nLICENSED under CC BY-NC 4.0",
        "CC-BY-NC-4.0",
        "notice",
        "a/long.txt",
    ),
    (
        "a/page",
        f"{SINGLE_LINE_PROSE}. Released under CC BY 4.0. {SINGLE_LINE_PROSE}",
        "CC-BY-4.0",
        "notice",
        "a/page",
    ),
    ("a/v/COPYING", BSD_HEADER, "BSD-3-Clause", "license_file", "a/v/COPYING"),
    ("a/v/w/deep.c", "", "BSD-3-Clause", "inherited", "a/v/COPYING"),
    (
        "a/own/LICENCE.md",
        "Ask us first.",
        UNKNOWN_LICENSE,
        "license_file",
        "a/own/LICENCE.md",
    ),
    ("a/own/notes", PROSE, UNKNOWN_LICENSE, "inherited", "a/own/LICENCE.md"),
    ("ab/sibling.txt", "My driving license is under the mat.", None, "none", None),
    (
        "two/LICENSE-MIT",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "two/LICENSE-MIT",
    ),
    (
        "two/LICENSE-ISC",
        "Released under the ISC License.",
        "ISC",
        "license_file",
        "two/LICENSE-ISC",
    ),
    ("two/tied.rs", PROSE, "ISC", "inherited", "two/LICENSE-ISC"),
    (None, f"{PROSE}\nAll rights reserved.", ALL_RIGHTS_RESERVED, "notice", None),
    (None, None, None, "none", None),
    ("", PROSE, None, "none", None),
]


def term_counts(text: str) -> Counter:
    words = re.findall(r"\d+(?:\.\d+)*|[^\W_]+", text.lower())
    return Counter([*words, *map(" ".join, pairwise(words))])


def cosine_similarity(left: str, right: str) -> float:
    num_licenses = len({name for name, _ in TEMPLATES})
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in term_counts(text)
        }
    )

    def tfidf_vector(text: str) -> dict[str, float]:
        counts = term_counts(text).items()
        return {
            term: (1 + math.log(count))
            * math.log1p(num_licenses / max(doc_freq[term], 1))
            for term, count in counts
        }

    a, b = tfidf_vector(left), tfidf_vector(right)
    return (
        sum(a[term] * b[term] for term in a.keys() & b.keys())
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark):
    cases = [
        *enumerate(FILE_TREE_CASES),
        (1, FILE_TREE_CASES[1]),
        (None, FILE_TREE_CASES[0]),
    ]
    files_df = create_df(
        spark, [(doc_id, *case[:2]) for doc_id, case in cases], FILES_SCHEMA
    )
    files_df = files_df.withColumns(
        dict.fromkeys(["row", "folder", "license", "own", "passages"], lit("extra"))
    )
    actual = (
        scan_licenses(files_df)
        .select("doc_id", "path", "license", "origin", "license_path")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, case[0], *case[2:]) for doc_id, case in cases
    )


def test_similarity_is_tfidf_cosine_and_root_license_is_inherited(spark):
    notice = "This code is licensed under the Apache License, Version 2.0"
    actual = scan_licenses(
        create_df(spark, [(1, "LICENSE", notice), (2, "x/y/z", "")], FILES_SCHEMA)
    ).collect()
    max_similarity = max(
        cosine_similarity(notice, text)
        for name, text in TEMPLATES
        if name == "Apache-2.0"
    )
    assert [(row.license, row.similarity) for row in actual] == [
        ("Apache-2.0", pytest.approx(max_similarity, abs=1e-6))
    ] * 2
    assert max_similarity < 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [], FILES_SCHEMA)).collect() == []
