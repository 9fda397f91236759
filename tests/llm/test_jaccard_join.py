"""Test the MinHash similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from nextbuy.llm import jaccard_join as joining
from nextbuy.llm.components import connected_components
from nextbuy.llm.jaccard_join import JaccardSettings, drop_near_duplicates, jaccard_join
from nextbuy.llm.minhash import Banding, MinHasher
from nextbuy.llm.tiles import count_shared_ngrams
from nextbuy.scratch import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    similar_pairs,
    connected_component_ids,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_rows


def brute_force_clusters(rows, threshold=0.8, ngram_size=5):
    def build_ngrams(words):
        return {
            tuple(words[start : start + ngram_size])
            for start in range(max(1, len(words) - ngram_size + 1))
        }

    pairs = similar_pairs(
        [build_ngrams((text or "").encode().split()) for _, text in rows], threshold
    )
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(index for pair in pairs for index in pair)
    return Counter(
        zip(
            ids,
            connected_component_ids(ids, pairs),
            (degrees[index] for index in range(len(rows))),
        )
    )


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, a large group straddling the threshold, exact duplicates, an edit chain and unrelated texts."""
    rng = random.Random(5)
    base_text = generate_text(rng, 200)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = (
        [replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)]
        + [base_text] * 40
        + edit_chain
    )
    texts += [generate_text(rng, rng.randint(3, 80)) for _ in range(40)] + [
        replace_random_words(rng, LONG_TEXT, 100)
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


@pytest.mark.parametrize("block_sets", [1024, 16])
def test_clusters_and_edge_counts_match_brute_force(spark, rows, block_sets):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "digest", "grams", "class_id"
    )
    assert Counter(
        to_sorted_rows(jaccard_join(docs_df, JaccardSettings(block_sets=block_sets)))
    ) == brute_force_clusters(rows)


def test_close_near_duplicates_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(6)
    base_text = generate_text(rng, 120)
    texts = [f"{base_text} visitor{i}" for i in range(300)] + [
        replace_random_words(rng, base_text, 2),
        replace_random_words(rng, base_text, 4),
    ]
    tile_assignments = []
    original_tile_links = joining._tile_links
    monkeypatch.setattr(
        joining,
        "_tile_links",
        lambda *args: tile_assignments.append(args[1]) or original_tile_links(*args),
    )

    result_df = jaccard_join(
        documents(spark, enumerate(texts)), JaccardSettings(block_sets=16)
    )
    assert Counter(to_sorted_rows(result_df)) == brute_force_clusters(
        list(enumerate(texts))
    )
    core_rows = to_records(tile_assignments[0].dropna(subset="core"))
    assert (
        len({row["key"] for row in core_rows}) == 300
        and max(row["meets"] for row in core_rows) == 1
    )


def test_shared_passage_does_not_create_large_candidate_groups(spark, monkeypatch):
    rng = random.Random(7)
    passage = [f"shared{i}" for i in range(84)]

    def with_unique_words(doc_id, n_words):
        return " ".join(passage + [f"own{doc_id}x{i}" for i in range(n_words)])

    originals = [
        with_unique_words(doc_id, rng.randint(21, 40)) for doc_id in range(300)
    ]
    # With 20 unique words, a text's similarity to the passage alone is exactly the threshold.
    texts = [
        *originals,
        " ".join(passage),
        with_unique_words(300, 20),
        f"{originals[0]} more",
        originals[1],
    ]
    tile_assignments = []
    original_tile_links = joining._tile_links
    monkeypatch.setattr(
        joining,
        "_tile_links",
        lambda *args: tile_assignments.append(args[1]) or original_tile_links(*args),
    )

    result = Counter(
        to_sorted_rows(
            jaccard_join(
                documents(spark, enumerate(texts)), JaccardSettings(block_sets=16)
            )
        )
    )
    assert (
        result == brute_force_clusters(list(enumerate(texts)))
        and (301, 300, 1) in result
    )
    assert (
        max(Counter(row["leader"] for row in to_records(tile_assignments[0])).values())
        <= 16
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(14)]
    # The second text has eight of the first's ten 5-grams and the third has seven, so only the first two match.
    boundary_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:12])),
        (22, " ".join(words[3:])),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *boundary_rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in to_records(deduplicated_df)) == Counter(
        [None, -7, 2, 3, 4, 6, 7, 7, 2**62, 20, 22]
    )


def test_empty_corpus_has_no_clusters(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_chooses_most_selective_banding_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(192 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="No banding"):
        Banding.for_recall(0.01, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    rng = np.random.default_rng(0)
    hasher = MinHasher(Banding(31, 6))
    unions = rng.integers(0, 2**63, (400, 100), np.uint64)
    collision_rate = np.mean(
        [hasher.buckets(union[:90]) == hasher.buckets(union[10:]) for union in unions]
    )
    assert collision_rate == pytest.approx(0.8**6, abs=0.015)


def test_shared_ngram_counts_include_rare_and_common_ngrams():
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(3000), 2500)) | set(rng.sample(range(3000, 9000), 300))
        for _ in range(50)
    ]
    sizes = np.array(list(map(len, sets)))
    ngrams = np.concatenate([sorted(ngram_set) for ngram_set in sets])
    counts = count_shared_ngrams(sizes, ngrams, slice(0, 20), slice(20, 50))
    assert counts.tolist() == [
        [len(left & right) for right in sets[20:]] for left in sets[:20]
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1000, 1060), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(5, 40)),
        (500, 500),
        (7, 99),
    ]
    expected = [(node, 5) for node in [*range(6, 40), 99]] + [
        (node, 1000) for node in range(1001, 1060)
    ]
    assert (
        to_sorted_rows(
            connected_components(literal_table(spark, edges, "a long, b long"))
        )
        == expected
    )
