"""Tests for secret detection with patterns and Markov models. All keys and passwords here are fake."""

import base64
import random
import string
import uuid

import pytest

from nextbuy.llm.randomness import fit_randomness_model, generate_labelled_samples
from nextbuy.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from nextbuy.scratch import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_rows

HEX = "0f3a9c1e7b5d2486" * 2
ACCESS_KEY = "AKIA" + "Q7XZ2WK9J4VB"
RANDOM_KEY = "zQ8xK2vN7pL4wR9tY6mB3cJ5"

IDENTIFIERS = """
    getUserAccountName AbstractSingletonProxyFactoryBean max_connection_pool_size DEFAULT_REQUEST_TIMEOUT_SECONDS
    internationalization Donaudampfschifffahrtsgesellschaft usr/local/share/documents how-to-bake-bread-2021
    XMLHttpRequestUpload test_case_number_42 background-color-primary readAllBytesFromFile
""".split()


def samples_table(spark, rows):
    return literal_table(spark, rows, "sample string, random boolean")


@pytest.fixture(scope="module")
def scanner(odd_docs):
    return SecretScanner(
        fit_randomness_model(
            generate_labelled_samples(
                with_conflicting_columns(odd_docs, "sample", "random", "words")
            )
        )
    )


def test_scanner_distinguishes_unseen_keys_from_identifiers(scanner):
    rng = random.Random(7)
    key_generators = [
        lambda: rng.randbytes(12).hex(),
        lambda: base64.b64encode(rng.randbytes(24)).decode(),
        lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=28)),
        lambda: "".join(rng.choices(string.ascii_uppercase + string.digits, k=32)),
        lambda: str(uuid.UUID(bytes=rng.randbytes(16))),
    ]
    keys = [generate_key() for generate_key in key_generators for _ in range(100)]
    assert sum(bool(scanner.spans(key)) for key in keys) >= 0.97 * len(keys)
    assert [name for name in IDENTIFIERS if scanner.spans(name)] == []
    assert scanner.spans(generate_text(rng, 5000).replace(" ", "_")) == []


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 "API_KEY" = "abcdefgh"', [("assign", 3, 23)]),
        ("password: short token=token=abcdefgh", [("assign", 16, 36)]),
        ("toKen=abcdefgh to\u212aen=abcdefgh ſecret=abcdefgh", [("assign", 0, 14)]),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]}", [("access", 1, 17)]),
        (f"{HEX[1:]} secret:{HEX}", [("assign", 32, 71), ("hex", 39, 71)]),
    ],
)
def test_pattern_spans_use_code_point_offsets(scanner, text, spans):
    assert [span for span in scanner.spans(text) if span[0] != "random"] == spans


def test_randomness_model_learns_from_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("ab", None),
        ("é a", False),
    ] * 20
    model = fit_randomness_model(samples_table(spark, rows))
    assert model.log_likelihood_ratio("babab") > 0 > model.log_likelihood_ratio("aaaaa")
    assert (
        fit_randomness_model(samples_table(spark, rows[:1])).log_likelihood_ratio(
            "babab"
        )
        == 0
    )


def test_finds_and_redacts_secrets_across_full_text(spark, no_docs, scanner):
    secret_rows = [
        (8, f"{LONG_TEXT} {RANDOM_KEY}"),
        (9, f"é token={HEX} and {ACCESS_KEY}."),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *secret_rows]), "secrets"
    )
    secrets_by_id = {
        row["doc_id"]: row["secrets"]
        for row in to_records(find_secrets(docs_df, scanner))
        if row["secrets"] != []
    }
    assert set(secrets_by_id) == {8, 9}
    assert secrets_by_id[8] == [
        {"kind": "random", "start": len(LONG_TEXT) + 1, "end": len(secret_rows[0][1])}
    ]

    redacted_df = redact_secrets(docs_df, scanner)
    expected_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, f"{LONG_TEXT} [SECRET]"),
            (9, "é [SECRET] and [SECRET]."),
        ],
    )
    assert redacted_df.columns == docs_df.columns and to_sorted_rows(
        redacted_df.select("doc_id", "text")
    ) == to_sorted_rows(expected_df)
    assert (
        find_secrets(
            no_docs,
            SecretScanner(fit_randomness_model(generate_labelled_samples(no_docs))),
        ).collect()
        == []
    )
