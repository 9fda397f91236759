"""Tests for text metrics, the quality rule cascade and the discriminant analysis classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm.measures import TextMetrics
from nextbuy.llm.quality_classifier import (
    STATISTICS,
    classify_quality,
    fit_quality_model,
    extract_features,
    extract_training_features,
)
from nextbuy.llm.quality_rules import (
    Rule,
    RuleProfile,
    apply_quality_rules,
    order_rules_by_efficiency,
    profile_rules,
    run_cascade,
)
from nextbuy.scratch import literal_table
from nextbuy.settings import BROADCAST_BYTES_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_records, to_sorted_rows

# Transforms that deliberately corrupt text to produce low-quality examples.
NOISE_TRANSFORMS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join([text[:60]] * 10),
    lambda text: re.sub("[a-z]", "7", text),
]


def labelled_corpus(seed, size):
    """Yield (doc_id, text, quality) rows, a quarter of which are corrupted and labelled low quality."""
    rng = random.Random(seed)
    for doc_id in range(size):
        text = generate_text(rng, rng.randint(40, 300))
        yield (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, rng.choice(NOISE_TRANSFORMS)(text), 0)
        )


def labels_table(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "a a a b ", "é#\t", "\n", "\r\n", "\u00a0", "\x1f", "<😀>"]
        )
    ).map("".join)
)
def test_text_metrics_match_reference_implementation(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    metrics = TextMetrics(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert metrics.n_symbols == len(re.findall("[#*$%&|<>]", text))
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_default_rules_keep_prose_and_reject_corrupted_text(spark):
    corpus = list(labelled_corpus(1, 120))
    result_df = apply_quality_rules(
        documents(spark, [row[:2] for row in corpus]), sample_rows=30
    )
    assert to_sorted_rows(result_df.select("doc_id", "kept")) == [
        (doc_id, quality == 1) for doc_id, _, quality in corpus
    ]


def test_quality_rules_handle_edge_case_rows(odd_docs, no_docs):
    records = to_records(
        apply_quality_rules(
            with_conflicting_columns(odd_docs, "kept", "n_words"), report=["n_words"]
        )
    )
    assert Counter(row["doc_id"] for row in records if row["kept"]) == Counter(
        [None, 2, 4, 5]
    )
    assert [row["n_words"] for row in records] == [
        len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS
    ]
    assert all(
        row["kept"] == (row["failed_rule"] is None) and row["odd.name"] == "odd.name"
        for row in records
    )
    assert apply_quality_rules(no_docs).collect() == []


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        Rule("never", lambda metrics: False),
        Rule("slow", lambda metrics: sum(range(300_000)) > 0),
        Rule("quick", lambda metrics: metrics.n_words < 2),
    ]
    profiles = profile_rules(
        documents(spark, enumerate(["one", "two words"] * 10)), rules
    )
    assert [profile.rejection_rate for profile in profiles] == [0.0, 1.0, 0.5]
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        "quick",
        "slow",
        "never",
    ]
    tied_profiles = [
        RuleProfile(rule, seconds, 0.0) for rule, seconds in zip(rules, [2.0, 1.0, 1.0])
    ]
    assert [rule.name for rule in order_rules_by_efficiency(tied_profiles)] == [
        "slow",
        "quick",
        "never",
    ]


def test_cascade_short_circuits_on_first_failed_rule(spark):
    rules = [
        Rule("empty", lambda metrics: metrics.n_words == 0),
        Rule("terse", lambda metrics: 6 / metrics.n_words > 2),
    ]
    result_df = run_cascade(
        documents(spark, [(1, ""), (2, "one"), (3, "one two three")]), rules
    )
    assert to_sorted_rows(result_df.select("doc_id", "failed_rule")) == [
        (1, "empty"),
        (2, "terse"),
        (3, None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    corpus = list(labelled_corpus(2, 400))
    labels = [(doc_id, quality) for doc_id, _, quality in corpus]
    invalid_labels = [(None, 1), (1, None), (2, 5), (9999, 0), labels[3]]
    features_df = extract_features(
        documents(spark, [(None, "no id"), *(row[:2] for row in corpus)])
    )
    return fit_quality_model(features_df, labels_table(spark, labels + invalid_labels))


def test_fit_matches_reference_regularized_discriminant_analysis(model):
    corpus = list(labelled_corpus(2, 400))
    features = np.array(
        [
            [
                feature_fn(TextMetrics(text.encode()))
                for feature_fn in STATISTICS.values()
            ]
            for _, text, _ in corpus
        ]
    )
    features_by_class = [
        features[[quality == label for *_, quality in corpus]] for label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)
    for samples, gaussian in zip(features_by_class, (model.bad, model.good)):
        blended_cov = 0.95 * np.cov(samples.T, bias=True) + 0.05 * pooled_cov
        covariance = 0.98 * blended_cov + np.diag(0.02 * features.var(axis=0) + 1e-6)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        expected = -0.5 * (mahalanobis_sq + np.linalg.slogdet(covariance)[1])
        assert gaussian.log_density(features) == pytest.approx(
            expected, rel=1e-6, abs=1e-6
        )
    assert model.prior_log_odds == pytest.approx(np.log(301 / 101))


@pytest.mark.parametrize(
    ("limit", "n_measured"), [(1 << 20, 5), (0, len(EDGE_CASE_ROWS))]
)
def test_skipping_unlabelled_documents_does_not_change_model(
    spark, configure, odd_docs, limit, n_measured
):
    configure({BROADCAST_BYTES_KEY: limit})
    labels_df = labels_table(
        spark, [(2, 1), (4, 1), (4, 1), (3, 0), (6, 0), (None, 0), (99, 1)]
    )
    features_df = extract_training_features(odd_docs, labels_df)
    actual_model = fit_quality_model(features_df, labels_df)
    expected_model = fit_quality_model(extract_features(odd_docs), labels_df)
    assert features_df.count() == n_measured
    for actual, expected in [
        (actual_model.good, expected_model.good),
        (actual_model.bad, expected_model.bad),
    ]:
        assert actual.mean == pytest.approx(
            expected.mean
        ) and actual.covariance == pytest.approx(expected.covariance)


def test_classifier_is_accurate_on_held_out_documents(spark, model):
    corpus = list(labelled_corpus(3, 200))
    scored_df = classify_quality(documents(spark, [row[:2] for row in corpus]), model)
    predictions = dict(to_sorted_rows(scored_df.select("doc_id", "predicted")))
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, _, quality in corpus])
        >= 0.98
    )


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, model):
    records = to_records(
        classify_quality(
            with_conflicting_columns(odd_docs, "score", "statistics"), model
        )
    )
    score_by_text = {row["text"] or "": row["score"] for row in records}
    assert len(records) == len(EDGE_CASE_ROWS)
    for row in records:
        assert 0 <= row["score"] <= 1 and row["score"] == pytest.approx(
            score_by_text[row["text"] or ""]
        )
        assert (row["predicted"], row["statistics"]) == (
            row["score"] >= 0.5,
            "statistics",
        )
    assert classify_quality(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(2, 1), (4, 1)], 0.75), ([(2, 0), (4, 0)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    model = fit_quality_model(extract_features(odd_docs), labels_table(spark, labels))
    for row in to_records(classify_quality(odd_docs, model)):
        assert (row["score"], row["predicted"]) == (pytest.approx(score), score >= 0.5)
