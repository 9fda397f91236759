"""Tests for spot signatures against a pure-Python reference implementation."""

import itertools
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import col

from nextbuy.llm.spot_signatures import (
    ANCHORS,
    fingerprint,
    pruned_jaccard,
    cluster_by_spot_signatures,
    spot_signatures,
)
from nextbuy.scratch import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    similar_pairs,
    connected_component_ids,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, to_records, to_sorted_rows


def reference_signatures(text, chain=2, distance=1):
    words = "".join(
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    ).split()

    def build_signature(start, stopwords):
        next_words = (
            words[i] for i in range(start + 1, len(words)) if words[i] not in stopwords
        )
        return words[start], *itertools.islice(
            next_words, distance - 1, chain * distance, distance
        )

    anchored = {
        build_signature(pos, ANCHORS)
        for pos, word in enumerate(words)
        if word in ANCHORS
    }
    return {signature for signature in anchored if len(signature) > 1} or {
        build_signature(pos, ()) for pos in range(len(words))
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    base_texts = [generate_text(rng, size) for size in (40, 100, 100, 250)]
    texts = [
        replace_random_words(rng, base, rng.randint(0, 14))[
            : rng.randint(len(base) * 3 // 4, len(base))
        ]
        for base in base_texts * 15
    ]
    return [*EDGE_CASE_ROWS, (8, "of the and"), *enumerate(texts, 100)]


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signature_overlap_matches_reference(spark, rows, chain, distance):
    signatures_col = spot_signatures(chain=chain, distance=distance).alias("found")
    records = to_records(documents(spark, rows).select("text", signatures_col))
    signature_sets = [
        (set(row["found"]), reference_signatures(row["text"], chain, distance))
        for row in records
    ]
    for (actual_a, expected_a), (
        actual_b,
        expected_b,
    ) in itertools.combinations_with_replacement(signature_sets, 2):
        assert len(actual_a & actual_b) == len(expected_a & expected_b)


def test_fingerprint_ignores_boilerplate_without_anchors(spark):
    article = "The council approved a new bridge over the river today."
    texts = [
        article,
        f"Home | News | Sports\n{article.upper()}\nContact | Imprint",
        article.replace("new", "old"),
        None,
    ]
    fingerprints_df = (
        documents(spark, enumerate(texts))
        .repartition(2)
        .select("doc_id", fingerprint(spot_signatures()))
    )
    original, with_boilerplate, edited, empty = (
        value for _, value in to_sorted_rows(fingerprints_df)
    )
    assert original == with_boilerplate != edited and empty == ""
    assert [len(part) for part in original.split(",")] == [16, 16, 16]
    assert "Python" not in get_executed_plan(fingerprints_df)


@pytest.mark.parametrize("threshold", [0.0, 0.44, 0.8, 1.0])
def test_pruned_jaccard_has_no_false_negatives(spark, threshold):
    sizes = list(itertools.product(range(51), repeat=2))
    schema = "a int, b int, x array<long>, y array<long>"
    pairs_df = literal_table(
        spark, [(a, b, [*range(a)], [*range(b)]) for a, b in sizes], schema
    )
    exact_jaccard = {(a, b): min(a, b) / max(a, b) if a or b else 1.0 for a, b in sizes}
    result = to_sorted_rows(
        pairs_df.select("a", "b", pruned_jaccard(col("x"), col("y"), threshold))
    )
    assert result == [
        (*pair, similarity if similarity >= threshold else 0.0)
        for pair, similarity in exact_jaccard.items()
    ]


def test_clusters_match_brute_force_comparison(spark, rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    expected = connected_component_ids(
        doc_ids, similar_pairs([reference_signatures(text) for _, text in rows], 0.7)
    )
    clusters_df = cluster_by_spot_signatures(
        with_conflicting_columns(documents(spark, rows), "signatures", "node"),
        threshold=0.7,
    )
    assert Counter(to_sorted_rows(clusters_df)) == Counter(zip(doc_ids, expected))


def test_empty_corpus_has_no_clusters(no_docs):
    assert cluster_by_spot_signatures(no_docs).collect() == []
