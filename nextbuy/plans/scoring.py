"""Jobs that score, compare, backfill and audit recommendation lists from external recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exists,
    inline,
    least,
    lit,
    struct,
)

from nextbuy.operators import evaluation, recommendations
from nextbuy.operators.baselines import top_sellers
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.sessions import FEW_VIEWS, purchase_labels, session_activity
from nextbuy.operators.statistics import bin_counts
from nextbuy.scratch import stage
from nextbuy.settings import LIST_LENGTH
from nextbuy.sources.exports import write_scored
from nextbuy.sources.outputs import resolve_output_dir
from nextbuy.sources.tables import Tables

RECOMMENDER = ["recommender"]

# Bin edges from 0 to 1.95 in steps of 0.05, covering the range of a factor model's top scores.
TOP_SCORE_EDGES = [step / 20 for step in range(40)]


def _scored_lists(tables: Tables) -> DataFrame:
    return evaluation.ndcg(
        tables.outside_recs(),
        purchase_labels(tables.train),
        tables.catalog,
        RECOMMENDER,
    )


def graded_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graded relevance of each recommended item against the session's actual purchase."""
    tables = Tables(spark, data_dir)
    recs = tables.outside_recs(LIST_LENGTH).drop("score").distinct()
    graded = evaluation.with_graded_relevance(
        recs, purchase_labels(tables.train), tables.catalog
    )
    return graded.withColumnRenamed("rank", "slot")


def session_ndcg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each list with graded NDCG@10 and write each recommender's scored lists as CSV."""
    scored = stage(_scored_lists(Tables(spark, data_dir)))
    write_scored(
        scored, f"{resolve_output_dir(spark, out_dir)}/scored_lists", RECOMMENDER
    )
    return scored.select("recommender", "seq", "relevances", "ndcg")


def rank_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize NDCG per recommender and rank the recommenders for model selection."""
    summary = evaluation.summarize_ndcg(
        _scored_lists(Tables(spark, data_dir)), RECOMMENDER
    )
    return evaluation.rank_runs(summary, ties=RECOMMENDER, decimals=9)


def ndcg_by_view_count(
    spark: SparkSession, data_dir: str, max_views: int = FEW_VIEWS
) -> DataFrame:
    """Summarize NDCG by recommender and session view count. Counts above ``max_views`` share one bucket."""
    tables = Tables(spark, data_dir)
    scored = lookup_join(_scored_lists(tables), session_activity(tables.train), "seq")
    bucketed = scored.withColumn(
        "view_group", least(coalesce("views", lit(0)), lit(max_views + 1)).cast("int")
    )
    summary = evaluation.summarize_ndcg(bucketed, ["recommender", "view_group"])
    return summary.withColumn("zero_share", 1 - col("ndcg_gt_0")).drop("ndcg_gt_0")


def recs_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ranked lists to the wide submission format: one row per list, with its top score."""
    return recommendations.recs_to_wide(
        Tables(spark, data_dir).outside_recs(LIST_LENGTH), RECOMMENDER
    )


def top_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each recommender's per-list top scores, as a measure of its confidence."""
    top_scores = (
        Tables(spark, data_dir)
        .outside_recs()
        .groupBy("recommender", "seq")
        .agg(recommendations.top_score())
    )
    bins = bin_counts(top_scores, F.round("top_score", 6), TOP_SCORE_EDGES, RECOMMENDER)
    return bins.select("recommender", "bin", "lower_edge", col("n").alias("sessions"))


def fill_with_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the top sellers for sessions where a recommender has no item at rank 1."""
    tables = Tables(spark, data_dir)
    grouped = tables.outside_recs(LIST_LENGTH).groupBy("recommender", "seq")
    rec_lists = grouped.agg(collect_set(struct("rank", "item_id")).alias("places"))
    valid_lists = rec_lists.filter(
        exists("places", lambda rec: (rec["rank"] == 1) & rec["item_id"].isNotNull())
    )
    recs = valid_lists.select(
        "recommender", "seq", lit("model").alias("source"), inline("places")
    )
    expected = recommendations.expected_lists(tables.outside_recs(), "recommender")
    fallback_recs = top_sellers(purchase_labels(tables.train))
    filled = recommendations.fill_with_top_sellers(
        recs, expected, fallback_recs, RECOMMENDER
    )
    return filled.select(
        "recommender", "seq", col("rank").alias("slot"), "item_id", "source"
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit table that shows the recommended items alongside each session's history."""
    tables = Tables(spark, data_dir)
    recs = tables.outside_recs(LIST_LENGTH).distinct()
    return recommendations.explain_recs(
        recs, tables.train, tables.catalog, "recommender"
    )
