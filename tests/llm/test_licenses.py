"""Test license notice detection against a brute-force search, and license expressions against known values."""

import random
import re

import pytest

from nextbuy.llm.license_expressions import evaluate_expression, parse_expression
from nextbuy.llm.licenses import NOTICES, LicenseScanner, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_records


@pytest.mark.parametrize(
    ("text", "postfix", "restriction"),
    [
        ("MIT", "mit", 0.2),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "mit gpl-3.0-only cc-by-nc-4.0 and or",
            0.2,
        ),
        ("(MIT or GPL-3.0+) and CC-BY-NC-4.0", "mit gpl-3.0+ or cc-by-nc-4.0 and", 0.8),
        (
            "CC0-1.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            "cc0-1.0 gpl-2.0 classpath-exception-2.0 with and",
            0.4,
        ),
        ("LGPL-2.1 */ AND MIT", "lgpl-2.1", 0.4),
        ("Apache-2.0. And then prose", "apache-2.0", 0.2),
        ("GPLv3\nOR MIT", "gplv3", 0.6),
        ("GPL-2.0 OR (MIT", "gpl-2.0", 0.6),
        ("MIT) OR", "mit", 0.2),
        ("Mitten", "mitten", 0.8),
        ("AND MIT", "", 0.8),
        ("()", "", 0.8),
    ],
)
def test_parses_and_evaluates_expressions_with_operator_precedence(
    text, postfix, restriction
):
    parsed, _ = parse_expression(text.encode())
    assert (" ".join(parsed), evaluate_expression(parsed).restriction) == (
        postfix,
        restriction,
    )


def test_deep_nesting_does_not_hit_recursion_limit():
    assert parse_expression(b"(" * 50_000 + b"MIT" + b")" * 50_000) == (
        ["mit"],
        100_003,
    )


@pytest.mark.parametrize(
    ("text", "licenses", "restriction"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 0.8),
        ("the GNU Lesser General\nPublic License", ["gpl", "lgpl"], 0.4),
        (
            "// SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT",
            ["cc-by", "cc-by-nc", "mit"],
            0.2,
        ),
        ('"license": "(BSD-3-Clause AND MPL-2.0)"', ["bsd", "mpl"], 0.4),
        ("MIT License. All Rights Reserved", ["mit", "reserved"], 1.0),
        ("SPDX-License-Identifier:", ["unknown"], 0.8),
        ("a driving license and a permit, mit dem acc by", [], 0.0),
    ],
)
def test_most_specific_matches_determine_restriction(text, licenses, restriction):
    assert LicenseScanner(NOTICES).scan(text.encode())[3:] == (licenses, restriction)


def test_finds_all_notice_phrase_occurrences(spark, no_docs):
    rng = random.Random(6)
    parts = [
        "CC",
        "by",
        "nc",
        "cc-BY",
        "All rights",
        "RESERVED",
        "general_public",
        "License",
        "é",
        "K",
        "\n",
        "!",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice([" ", " ", ""]) for _ in range(60))
        for _ in range(60)
    ]
    rows = [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} cc by"), *enumerate(texts, 100)]
    scanned_rows = to_records(
        scan_licenses(
            with_conflicting_columns(documents(spark, rows), "notices", "n_words")
        )
    )

    assert (
        len(scanned_rows) == len(rows)
        and sum(len(row["notices"]) for row in scanned_rows) > 100
    )
    for row in scanned_rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row["text"] or "").encode().lower().decode(),
        )
        ngrams = {
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in range(1, 9)
        }
        assert sorted(
            (notice["word"], notice["phrase"]) for notice in row["notices"]
        ) == sorted(ngram for ngram in ngrams if ngram[1] in NOTICES)
        assert (row["n_words"], row["_fields"]) == (len(words), "_fields")
    assert scan_licenses(no_docs).collect() == []
