"""Tests against hand-computed results for a synthetic dataset of six items and four training sessions."""

from datetime import datetime, timedelta

import pytest

from nextbuy.operators.interactions import with_recency_weights
from nextbuy.plans import baselines, events, exploration, interactions
from nextbuy.scratch import literal_table
from nextbuy.sources.outputs import store
from nextbuy.sources.tables import SCHEMAS
from tests.shop import write_tables
from tests.support import to_sorted_rows

CATALOG = [
    (1, "phone", "MLB-PHONES", "MLB1", 100.0, "new"),
    (2, "phone", "MLB-PHONES", "MLB1", 300.0, "used"),
    (3, "table", "MLM-TABLES", "MLM1", 50.0, "new"),
    (4, "table", "MLM-TABLES", "MLM1", None, None),
    (5, "tyre", "MLB-TYRES", "MLB2", 400.0, "new"),
    (6, "shoe", "MLB-SHOES", "MLB3", 20.0, "used"),
]

# Maps session ID to (viewed item IDs and search queries in order, purchased item ID).
HISTORIES = {
    0: ([1, 2, "mesa roja"], 1),
    1: ([2, 3], 4),
    2: ([6, 6, 3], 5),
    3: (["ROJA roja azul", "vermelha"], 1),
}


def history_rows(seq, history, item_bought):
    for pos, entry in enumerate(history):
        event_type, item_id, query = (
            ("search", None, entry) if isinstance(entry, str) else ("view", entry, None)
        )
        yield seq, pos, event_type, item_id, query, None, None
    yield seq, len(history), "buy", None, None, None, item_bought


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    vocabulary = [
        ("pt", "mesa"),
        ("es", "mesa"),
        ("pt", "azul"),
        ("es", "azul"),
        ("es", "roja"),
        ("pt", "vermelha"),
    ]
    tables = {
        "item_catalog": CATALOG,
        "train_events": [
            row
            for seq, session in HISTORIES.items()
            for row in history_rows(seq, *session)
        ],
        "test_events": [(0, 0, "search", None, "roja vermelha", None)],
        "word_vectors": [(*entry, [0.0]) for entry in vocabulary],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


EXPECTED = {
    # Session 1 has one view per site, and the tie is broken in favor of Spanish.
    events.session_language: [
        ("test", 0, None, "pt", 0),
        ("train", 0, "pt", "pt", 2),
        ("train", 1, "es", "es", 1),
        ("train", 2, "pt", "pt", 2),
        ("train", 3, None, "pt", 0),
    ],
    exploration.session_condition_mix: [
        (0, 3, 2 / 3, 1 / 3),
        (1, 2, 0.5, 0.5),
        (2, 4, 0.5, 0.5),
        (3, 1, 1.0, None),
    ],
    # Session 1's purchased item has a null price, so it falls back to the last viewed price (50).
    exploration.session_price_profile: [
        (0, 200.0, 200 / 2**0.5, 100.0, 100.0),
        (1, 175.0, 250 / 2**0.5, 50.0, 250.0),
        (2, 30.0, 300**0.5, 400.0, -92.5),
        (3, None, None, 100.0, None),
    ],
    # Session 0's mean viewed price is exactly twice its purchase price, so the strict comparison excludes it at 2.0.
    exploration.price_comparison_shares: [
        (0.5, 4, 2, 0.5),
        (1.0, 4, 2, 0.5),
        (2.0, 4, 1, 0.25),
    ],
    exploration.upsell_ratio_summary: [
        (1, 40 / 3, None, 40 / 3, 40 / 3, 40 / 3, 40 / 3)
    ],
    exploration.item_hit_rates: [(11, 1, 1 / 11, 4, 1, 0.25)],
    exploration.domain_hit_rate: [(4, 2, 0.5)],
    exploration.domain_overlap: [(1, 1, 2)],
    baselines.targets_by_viewed_domain: [
        ("MLB-PHONES", 1, 1, 1),
        ("MLB-PHONES", 2, 4, 1),
        ("MLB-SHOES", 1, 5, 1),
        ("MLM-TABLES", 1, 4, 1),
        ("MLM-TABLES", 2, 5, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_rows(spark, shop, job):
    assert to_sorted_rows(job(spark, shop)) == [
        pytest.approx(row) for row in EXPECTED[job]
    ]


def test_recency_weights_round_half_days_to_even(spark):
    latest_time = datetime(2023, 3, 20)
    ages_in_days = [3.5, 2.5, 1.5, 0.5, 0]
    views = [
        (0, pos, "view", 1, None, latest_time - timedelta(days=age))
        for pos, age in enumerate(ages_in_days)
    ]
    weights_df = with_recency_weights(
        literal_table(spark, views, SCHEMAS["test_events"]), decay=0.5
    )
    assert to_sorted_rows(weights_df.select("pos", "day_weight")) == list(
        enumerate([1 / 16, 1 / 4, 1 / 4, 1.0, 1.0])
    )


def test_encoded_lists_are_decoded_with_stored_id_mappings(spark, shop, tmp_path):
    interactions.encode_interactions(spark, shop, str(tmp_path))
    schema = (
        "recommender string, seq_code int, item_codes array<int>, scores array<double>"
    )
    encoded_rows = [("knn", 2, [5, -1, 5], [0.5, None, 0.25]), ("knn", 0, [], [])]
    store(literal_table(spark, encoded_rows, schema), f"{tmp_path}/in")
    assert to_sorted_rows(
        interactions.decode_coded_lists(spark, f"{tmp_path}/in", str(tmp_path))
    ) == [
        ("knn", 2, 1, 2, 5, 6, 0.5),
        ("knn", 2, 2, 2, -1, None, None),
        ("knn", 2, 3, 2, 5, 6, 0.25),
    ]
