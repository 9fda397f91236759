"""Jobs for the baseline recommenders, which need no trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextbuy.operators import baselines, navigation, recommendations
from nextbuy.operators.evaluation import ndcg, summarize_ndcg
from nextbuy.operators.joins import union_all
from nextbuy.operators.sessions import purchase_labels, session_language
from nextbuy.scratch import spool
from nextbuy.settings import LIST_LENGTH
from nextbuy.sources.exports import write_submission
from nextbuy.sources.outputs import resolve_output_dir, store
from nextbuy.sources.tables import Tables


def top_viewed_items(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each test session's most viewed items."""
    return baselines.get_top_viewed_items(Tables(spark, data_dir).test, k)


def slot_coverage(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Report how many recommendation slots the test sessions' viewed items leave empty before padding."""
    return recommendations.slot_coverage(Tables(spark, data_dir).test, k)


def baseline_repeat_last_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a submission of each test session's most viewed items, padded by repeating the last one."""
    recs = baselines.baseline_repeat_last(Tables(spark, data_dir).test)
    write_submission(recs, f"{resolve_output_dir(spark, out_dir)}/submission")
    return recs


def baseline_repeat_first_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a submission of each test session's most viewed items, padded by repeating the first one."""
    recs = baselines.baseline_repeat_first(Tables(spark, data_dir).test)
    write_submission(recs, f"{resolve_output_dir(spark, out_dir)}/submission")
    return recs


def baseline_ndcg_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDCG of both most-viewed baselines on the training sessions, as a benchmark for models."""
    tables = Tables(spark, data_dir)
    top_viewed = spool(baselines.collect_top_viewed_items(tables.train))
    baseline_dfs = []
    for name, pad_fn in baselines.PADDING_STRATEGIES.items():
        recs, fallback = baselines.most_viewed_baseline(top_viewed, pad_fn)
        baseline_dfs.append(
            recs.withColumns(
                {"baseline": lit(name), "fallback_item": lit(fallback).cast("long")}
            )
        )
    by = ["baseline", "fallback_item"]
    scored = ndcg(
        union_all(baseline_dfs), purchase_labels(tables.train), tables.catalog, by
    )
    return summarize_ndcg(scored, by)


def top_sellers(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Rank the most purchased items, overall and per session language, as a fallback for sessions with no list."""
    tables = Tables(spark, data_dir)
    labels = purchase_labels(tables.train).join(
        session_language(tables.train, tables.catalog), "seq"
    )
    return baselines.top_sellers_by_language(labels, k)


def targets_by_viewed_domain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write, for each viewed domain, the items most often purchased by sessions that viewed it."""
    tables = Tables(spark, data_dir)
    targets = navigation.targets_by_viewed_domain(tables.train, tables.catalog)
    return store(targets, f"{resolve_output_dir(spark, out_dir)}/domain_targets")


def domain_target_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each test session the items most often purchased by viewers of its most viewed domain."""
    tables = Tables(spark, data_dir)
    targets = navigation.targets_by_viewed_domain(tables.train, tables.catalog)
    return baselines.recommend_domain_targets(tables.test, tables.catalog, targets)
