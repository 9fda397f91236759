"""Tests for submissions: the recommendation source selected for each session and the output file contents."""

from dataclasses import replace

import pytest
from nextbuy.operators.baselines import baseline_repeat_first, baseline_repeat_last
from nextbuy.operators.recommendations import (
    recommend_hybrid,
    validate_one_list_per_session,
)
from nextbuy.plans import baselines
from nextbuy.scratch import literal_table
from nextbuy.sources.outputs import current_version, load
from tests.shop import generate_edge_case_tables, write_tables
from tests.support import read_part_lines, to_ranked_lists

FAST_ALS_PARAMS = {"factors": 8, "iterations": 2}
RECS_SCHEMA = "seq long, rank int, item_id long, score double"


def assert_submission_matches(spark, out_dir, ranked_lists):
    expected = [
        ",".join(map(str, items + [""] * (10 - len(items))))
        for _, items in sorted(ranked_lists.items())
    ]
    assert read_part_lines(current_version(spark, f"{out_dir}/submission")) == expected


@pytest.fixture(scope="module")
def two_sites_dir(spark, tmp_path_factory):
    """Write the synthetic dataset with only MLB and MLM items, since each other site would count as a separate language."""
    tables = generate_edge_case_tables()
    tables["item_catalog"] = [
        item for item in tables["item_catalog"] if item[3][:3] in ("MLB", "MLM")
    ]
    return write_tables(tmp_path_factory.mktemp("two_sites"), tables)


def test_new_submission_overwrites_previous_submission(spark, odd_dir, tmp_path):
    baselines.baseline_repeat_last_submission(spark, odd_dir, str(tmp_path))
    latest_recs = baselines.baseline_repeat_first_submission(
        spark, odd_dir, str(tmp_path)
    )
    assert_submission_matches(spark, tmp_path, to_ranked_lists(latest_recs))


def test_fallback_item_is_computed_after_padding(spark):
    rows = [(0, "view", 1), (0, "view", 1), (0, "view", 2), (1, "search", None)]
    events = literal_table(spark, rows, "seq long, event_type string, item_id long")
    assert to_ranked_lists(baseline_repeat_last(events, k=4)) == {
        0: [1, 2, 2, 2],
        1: [2, 2, 2, 2],
    }
    assert to_ranked_lists(baseline_repeat_first(events, k=4)) == {
        0: [1, 2, 1, 1],
        1: [1, 1, 1, 1],
    }
    assert to_ranked_lists(baseline_repeat_last(events.filter("seq = 1"), k=2)) == {
        1: [None, None]
    }


def test_hybrid_falls_back_when_preferred_source_is_missing(spark):
    als_recs = literal_table(
        spark, [(seq, 1, 100, 0.5) for seq in (1, 2, 3)], RECS_SCHEMA
    )
    search_recs = literal_table(
        spark, [(seq, 1, 200, 0.5) for seq in (1, 3, 4)], RECS_SCHEMA
    )
    view_counts = {1: 3, 2: 3, 3: 4, 4: 4, 5: 0}
    sessions = literal_table(
        spark,
        [(seq, "es", n) for seq, n in view_counts.items()],
        "seq long, lang string, views long",
    )
    best_sellers = literal_table(
        spark, [("pt", 1, 300), ("both", 1, 400)], "lang string, rank int, item_id long"
    )
    ranked_lists = to_ranked_lists(
        recommend_hybrid(als_recs, search_recs, sessions, best_sellers, max_views=3)
    )
    assert ranked_lists == {1: [200], 2: [100], 3: [100], 4: [200], 5: [400]}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, "als", 1), (0, "search", 1)],
        [(0, "als", 1), (0, "als", 3)],
        [(0, "als", 1), (9, "als", 1)],
    ],
    ids=["no list", "two lists", "a gap", "an unknown session"],
)
def test_rejects_invalid_recommendation_lists(spark, rows):
    recs = literal_table(spark, rows, "seq long, source string, rank int")
    with pytest.raises(ValueError, match="exactly one list"):
        validate_one_list_per_session(recs, spark.range(1).toDF("seq"))
