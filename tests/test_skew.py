"""Tests for data skew handling when one session and one item each account for a third of the rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64
from nextbuy.operators.baselines import get_top_viewed_items
from nextbuy.operators.blocks import partition_by_block, cogroup_blocks
from nextbuy.operators.catalog import find_duplicate_titles
from nextbuy.operators.embedding import (
    WordVectors,
    _lookup_token_vectors,
    find_oov_tokens,
)
from nextbuy.operators.evaluation import with_graded_relevance
from nextbuy.operators.events import (
    attach_domains,
    enrich_events,
    with_event_gaps,
    order_events,
    propagate_label,
)
from nextbuy.operators.histories import build_session_events
from nextbuy.operators.interactions import (
    build_interaction_matrix,
    normalize_weights,
    with_recency_weights,
)
from nextbuy.operators.navigation import approx_domain_reach
from nextbuy.operators.prices import session_price_profile
from nextbuy.operators.sessions import attach_language, session_language
from nextbuy.plans import baselines, events_sql
from nextbuy.scratch import stage
from nextbuy.settings import BROADCAST_BYTES_KEY
from nextbuy.sources.tables import Tables
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows, run_sql

ROW_PRESERVING_TRANSFORMS = {
    "labels": lambda events, catalog: propagate_label(events),
    "domains": attach_domains,
    "domains among searches": lambda events, catalog: attach_domains(
        with_alternating_searches(events), catalog
    ),
    "item fields": lambda events, catalog: enrich_events(events, catalog, ["title"]),
    "languages": lambda events, catalog: attach_language(
        events, session_language(events, catalog)
    ),
    "recency": lambda events, catalog: with_recency_weights(events),
    "normalized weights": lambda events, catalog: normalize_weights(
        build_interaction_matrix(events)
    ),
    "gaps": lambda events, catalog: with_event_gaps(events, stretch_positions=1024),
    "sorting": lambda events, catalog: order_events(events, "kind"),
    "shared titles": lambda events, catalog: find_duplicate_titles(catalog),
}


def with_alternating_searches(events):
    return events.withColumn("event_type", expr("if(pos % 2 = 0, 'search', 'view')"))


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture(scope="module")
def skewed(spark):
    ids_df = spark.range(0, 90_000, 1, 16)
    events = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id div 9) AS seq",
        "CAST(id AS int) AS pos",
        "'view' AS event_type",
        "if(id % 3 = 1, 0, id) AS item_id",
        "CAST(timestamp_seconds(id) AS timestamp_ntz) AS event_timestamp",
        "if(id % 4 = 0, id, NULL) AS item_bought",
    )
    catalog = ids_df.selectExpr(
        "id AS item_id",
        "if(id % 3 = 0, 'hot', string(id div 9)) AS title",
        "'MLB-X' AS domain_id",
        "'MLB1' AS category_id",
        "double(id) AS price",
    )
    return stage(events), stage(catalog)


@pytest.fixture
def scaled_down(configure):
    """Scale Spark's size thresholds down to match the test data, leaving other settings at their defaults."""
    configure(
        {
            BROADCAST_BYTES_KEY: 0,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_hot_keys_are_split_across_tasks(scaled_down, skewed, name):
    assert largest_task_share(ROW_PRESERVING_TRANSFORMS[name](*skewed)) < 0.15


def test_graded_relevance_avoids_sort_merge_join_on_recommendations(
    scaled_down, skewed
):
    events, catalog = skewed
    ground_truth = events.groupBy("seq").agg(F.max("item_bought").alias("item_bought"))
    plan = get_executed_plan(
        with_graded_relevance(events.select("seq", "item_id"), ground_truth, catalog)
        .groupBy("relevance")
        .count()
    )
    sort_merge_joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert (
        all("item_bought" in line for line in sort_merge_joins)
        and plan.count("ShuffledHashJoin") == 2
    )


def test_hot_item_views_are_salted_before_sketch_aggregation(scaled_down, skewed):
    reach = approx_domain_reach(*skewed)
    assert "_salt" in get_executed_plan(reach)
    ((_, views, sessions, items),) = to_sorted_rows(reach)
    assert (views, sessions, items) == (
        90_000,
        pytest.approx(10_000, rel=0.03),
        pytest.approx(60_000, rel=0.03),
    )


def test_frequent_token_is_split_across_tasks(scaled_down, skewed):
    events, catalog = skewed
    word_vectors = WordVectors.of(
        catalog.selectExpr(
            "'pt' AS lang", "string(item_id) AS word", "array(1F) AS vector"
        )
    )
    texts = events.selectExpr("pos", "'pt' AS lang", "string(item_id) AS text")
    assert (
        largest_task_share(_lookup_token_vectors(texts, ["pos"], "text", word_vectors))
        < 0.15
    )


def test_price_and_ingest_joins_use_skew_join_for_hot_item(scaled_down, skewed):
    events, catalog = skewed
    event_struct = (
        "struct(string(item_id) AS event_info, '' AS event_timestamp, event_type)"
    )
    sessions = events.selectExpr(
        "'train' AS dataset",
        "pos AS seq",
        "'ok' AS status",
        f"array({event_struct}) AS user_history",
        "item_bought",
    )
    single_view_sessions = events.withColumn("seq", xxhash64("pos"))
    for result in (
        session_price_profile(single_view_sessions, catalog),
        build_session_events(sessions, catalog),
    ):
        assert "skew=true" in get_executed_plan(result)


def test_hot_sessions_and_searches_are_salted_without_aqe(
    spark, configure, skewed, odd_dir
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    events, _ = skewed
    searches = events.selectExpr(
        "seq", "pos", "'search' AS event_type", "string(item_id) AS search_text"
    )
    sessions = events.selectExpr("seq", "'pt' AS lang").distinct()
    for result in (
        propagate_label(events),
        find_oov_tokens(searches, sessions, Tables(spark, odd_dir).words()),
    ):
        assert largest_task_share(result) < 0.15


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 10, Partial" in get_executed_plan(
        get_top_viewed_items(skewed[0])
    )


@pytest.mark.parametrize("positions", [1, 3])
def test_event_gaps_are_independent_of_session_chunk_size(spark, odd_dir, positions):
    gaps = with_event_gaps(Tables(spark, odd_dir).train, positions).select(
        "seq", "pos", "gap_seconds", "time_diff"
    )
    assert_same_rows(gaps, run_sql(odd_dir, events_sql.EVENT_GAPS))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure, odd_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(baselines.top_viewed_items(spark, odd_dir))
    assert "ReadSchema: struct<seq:bigint,event_type:string,item_id:bigint>" in plan
    assert "EqualTo(event_type,view)" in plan


def test_cogroup_uses_one_task_per_block_and_one_shuffle_per_side(spark):
    df = spark.range(600).selectExpr("id % 6 AS block", "id % 4 AS lang")

    def count_rows(key, left, right):
        return pa.table({"left": [len(left)], "right": [len(right)]})

    partitioned_dfs = partition_by_block(df, 6), partition_by_block(
        df.filter("lang > 0"), 6
    )
    sizes = cogroup_blocks(
        *partitioned_dfs, ["lang"], count_rows, "left long, right long"
    )
    assert to_sorted_rows(sizes) == [(50, 50)] * 9
    assert get_executed_plan(sizes).count("Exchange") == 2
    assert largest_task_share(sizes) == 2 / 9
