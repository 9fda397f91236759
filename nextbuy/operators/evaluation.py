"""Evaluate ranked recommendations against ground-truth purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    map_values,
    row_number,
    struct,
    transform,
    try_element_at,
)

from nextbuy.functions.events import equals_non_null
from nextbuy.functions.lists import collect_by_rank, list_ndcg
from nextbuy.operators.catalog import attach_domain
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.recommendations import preferred_source, top_score
from nextbuy.operators.statistics import share
from nextbuy.settings import LIST_LENGTH

# Relevance grades for matching the purchased item and for matching its domain.
ITEM_RELEVANCE = 12
DOMAIN_RELEVANCE = 1


def attach_ground_truth(
    recs: DataFrame, ground_truth: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the recommended item's domain, the session's purchased item and the purchased item's domain."""
    purchases = attach_domain(
        ground_truth.select("seq", "item_bought"),
        catalog,
        "item_bought",
        "bought_domain_id",
    )
    # Rows for a popular item compress too well to trigger skew splitting. A hash join streams them without sorting.
    return lookup_join(
        attach_domain(recs, catalog.hint("shuffle_hash")),
        purchases.hint("shuffle_hash"),
        "seq",
    )


def with_graded_relevance(
    recs: DataFrame, ground_truth: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each recommendation's ``relevance``. The purchased item gets both grades, unless it has no domain."""
    same_item = equals_non_null(col("item_id"), col("item_bought")).cast("int")
    same_domain = equals_non_null(col("domain_id"), col("bought_domain_id")).cast("int")
    relevance = ITEM_RELEVANCE * same_item + DOMAIN_RELEVANCE * same_domain
    return attach_ground_truth(recs, ground_truth, catalog).withColumn(
        "relevance", relevance
    )


def ndcg(
    recs: DataFrame,
    ground_truth: DataFrame,
    catalog: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute NDCG@k, returning one row per list with ``item_ids``, ``item_bought``, ``relevances`` and ``ndcg``.

    Includes ``top_score`` if ``recs`` has scores. Missing ranks have zero relevance and duplicate rows count once.
    """
    graded_recs = with_graded_relevance(
        recs.filter(col("rank").between(1, k)), ground_truth, catalog
    )
    rec_lists = graded_recs.groupBy(*group_cols, "seq").agg(
        array_compact(collect_by_rank("item_id", k)).alias("item_ids"),
        *([top_score()] if "score" in recs.columns else []),
        F.max("item_bought").alias("item_bought"),
        transform(
            collect_by_rank("relevance", k), lambda grade: coalesce(grade, lit(0))
        ).alias("relevances"),
    )
    return rec_lists.withColumn("ndcg", list_ndcg("relevances", k))


def summarize_ndcg(
    ndcg_scores: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the list count, mean NDCG, fraction of lists with positive NDCG and any ``extra_aggs`` per group."""
    return ndcg_scores.groupBy(*group_cols).agg(
        count("*").alias("sessions"),
        avg("ndcg").alias("mean_ndcg"),
        share(count_if(col("ndcg") > 0), count("*")).alias("ndcg_gt_0"),
        *extra_aggs,
    )


def rank_runs(
    runs: DataFrame,
    ties: Sequence[str],
    group_cols: Sequence[str] = (),
    metric: str = "mean_ndcg",
    decimals: int | None = None,
) -> DataFrame:
    """Rank runs (one per row) from 1 by descending ``metric``, optionally rounded to ``decimals``."""
    metric_value = col(metric) if decimals is None else F.round(metric, decimals)
    return runs.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*group_cols).orderBy(metric_value.desc(), *ties)
        ),
    )


def compute_list_agreement(
    recs: DataFrame, other_recs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the item overlap and top-1 agreement of ``recs`` with ``other_recs`` for the same sessions."""
    joined = recs.join(
        other_recs.select("seq", "item_id", col("rank").alias("other_rank")),
        ["seq", "item_id"],
        "left",
    )
    is_top_ranked = col("rank") == 1
    return joined.groupBy(*group_cols).agg(
        count_if(is_top_ranked).alias("sessions"),
        share(count("other_rank"), count("*")).alias("shared_items"),
        share(
            count_if(is_top_ranked & (col("other_rank") == 1)), count_if(is_top_ranked)
        ).alias("same_first_item"),
    )


def compare_recommenders(
    ndcg_scores: DataFrame,
    sessions: DataFrame,
    ground_truth: DataFrame,
    recommenders: Sequence[str],
) -> DataFrame:
    """Return one row per session and recommender, given ``ndcg`` output by ``source``. Missing lists score 0."""
    expected_pairs = sessions.join(ground_truth, "seq", "left").withColumn(
        "recommender", explode(lit(list(recommenders)))
    )
    rec_lists = ndcg_scores.selectExpr(
        "source AS recommender", "seq", "item_ids", "ndcg"
    )
    return expected_pairs.join(rec_lists, ["recommender", "seq"], "left").select(
        "recommender",
        "seq",
        "lang",
        coalesce("item_ids", array()).alias("item_ids"),
        "item_bought",
        coalesce("ndcg", lit(0.0)).alias("ndcg"),
    )


def compare_thresholds(
    ndcg_scores: DataFrame, sessions: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the list the hybrid recommender would serve, and its NDCG, per session and ``max_views`` threshold.

    ``ndcg_scores`` is the ``ndcg`` output for the ``als`` and ``search`` sources, so each list is scored only once.
    """
    candidate = struct("source", "item_ids", "ndcg")
    empty_candidate = expr(
        "struct('none' AS source, CAST(array() AS array<bigint>) AS item_ids, 0D AS ndcg)"
    )
    candidates = ndcg_scores.groupBy("seq").agg(
        map_from_entries(collect_list(struct("source", candidate))).alias("offers")
    )
    threshold_grid = sessions.join(candidates, "seq", "left").withColumn(
        "max_views", explode(lit(list(thresholds)))
    )
    preferred = try_element_at("offers", preferred_source(col("max_views")))
    selected = threshold_grid.withColumn(
        "chosen", coalesce(preferred, get(map_values("offers"), 0), empty_candidate)
    )
    return selected.select("seq", "max_views", "views", "chosen.*")
