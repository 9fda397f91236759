"""Exploratory analysis of views and purchases in training sessions: conditions, prices, items and domains."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import navigation, prices
from nextbuy.operators.events import union_datasets
from nextbuy.operators.joins import union_all
from nextbuy.operators.statistics import approx_percentiles, histogram, strictly_between
from nextbuy.scratch import stage
from nextbuy.session import run_concurrently
from nextbuy.sources.outputs import (
    new_version,
    resolve_output_dir,
    read_parquet,
    write_parquet,
)
from nextbuy.sources.tables import Tables

# Maps each summary metric of the report to its source table and the SQL expression that extracts it.
HEADLINES = {
    "catalog_new_share": (
        "condition_shares",
        "max(if(scope = 'catalog' AND item_condition = 'new', share, NULL))",
    ),
    "bought_new_share": (
        "condition_shares",
        "max(if(scope = 'purchases' AND item_condition = 'new', share, NULL))",
    ),
    "median_price_delta": ("price_delta_summary", "max(p50)"),
    "bounded_mean_price_delta": ("price_delta_summary", "max(bounded_mean)"),
    "viewed_dearer_share": (
        "price_comparison_shares",
        "max(if(factor = 1, share, NULL))",
    ),
    "event_hit_share": ("item_hit_rates", "max(event_share)"),
    "session_hit_share": ("item_hit_rates", "max(session_share)"),
    "domain_hit_share": ("domain_hit_rate", "max(share)"),
    "shared_domains": ("domain_overlap", "max(viewed_and_bought)"),
}


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shares of new and used items in the catalog, in views and purchases combined, and in purchases."""
    tables = Tables(spark, data_dir)
    return navigation.condition_shares(tables.train, tables.catalog)


def session_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of new and used items in each session."""
    tables = Tables(spark, data_dir)
    return navigation.session_condition_mix(tables.train, tables.catalog)


def session_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's viewed prices with its purchase price."""
    tables = Tables(spark, data_dir)
    return prices.session_price_profile(tables.train, tables.catalog)


def price_delta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the percentage by which the mean viewed price exceeds the purchase price, with and without outliers."""
    return prices.price_delta_summary(
        stage(session_price_profile(spark, data_dir).select("delta"))
    )


def price_delta_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of the delta between viewed and purchase prices, excluding outliers."""
    inliers_df = session_price_profile(spark, data_dir).filter(
        strictly_between("delta", prices.DELTA_BOUNDS)
    )
    return histogram(
        stage(inliers_df.select("delta")), "delta", bins
    ).withColumnRenamed("n", "sessions")


def approx_price_delta_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price delta percentiles in a single pass without sorting, for setting outlier bounds."""
    return approx_percentiles(
        session_price_profile(spark, data_dir), "delta", [10, 50, 90, 95]
    )


def price_comparison_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions whose mean viewed price exceeds 0.5, 1 and 2 times the purchase price."""
    return prices.price_comparison_shares(session_price_profile(spark, data_dir))


def upsell_ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratio of purchase price to mean viewed price for sessions where it is at least 1."""
    return prices.upsell_ratio(
        stage(session_price_profile(spark, data_dir).select("view_mean", "buy_price"))
    )


def item_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the purchased item was viewed earlier in the session."""
    return navigation.item_hit_rates(Tables(spark, data_dir).train)


def domain_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions that viewed an item in the purchased item's domain."""
    tables = Tables(spark, data_dir)
    return navigation.domain_hit_rate(tables.train, tables.catalog)


def domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the set of viewed domains with the set of purchased domains."""
    tables = Tables(spark, data_dir)
    return navigation.domain_overlap(tables.train, tables.catalog)


def top_bought_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most purchased domains with their catalog item counts."""
    tables = Tables(spark, data_dir)
    return navigation.top_domain_sizes(tables.train, tables.catalog)


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and items per viewed domain, avoiding the shuffle of an exact distinct count."""
    tables = Tables(spark, data_dir)
    return navigation.approx_domain_reach(
        union_datasets(tables.train, tables.test), tables.catalog
    )


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the exploration tables as one versioned report, and return the summary metrics read from them."""
    tables = Tables(spark, data_dir)
    train_df = tables.train
    catalog_df = tables.catalog
    with new_version(
        spark, f"{resolve_output_dir(spark, out_dir)}/report"
    ) as report_dir:
        write_parquet(
            prices.session_price_profile(train_df, catalog_df),
            f"{report_dir}/session_price_profile",
        )
        profile_df = read_parquet(spark, f"{report_dir}/session_price_profile")
        builders = {
            "condition_shares": lambda: navigation.condition_shares(
                train_df, catalog_df
            ),
            "price_delta_summary": lambda: prices.price_delta_summary(profile_df),
            "price_comparison_shares": lambda: prices.price_comparison_shares(
                profile_df
            ),
            "item_hit_rates": lambda: navigation.item_hit_rates(train_df),
            "domain_hit_rate": lambda: navigation.domain_hit_rate(train_df, catalog_df),
            "domain_overlap": lambda: navigation.domain_overlap(train_df, catalog_df),
            "top_bought_domains": lambda: navigation.top_domain_sizes(
                train_df, catalog_df
            ),
        }
        run_concurrently(
            spark,
            lambda name: write_parquet(builders[name](), f"{report_dir}/{name}"),
            builders,
        )
    report_dfs = {
        name: read_parquet(spark, f"{report_dir}/{name}") for name in builders
    }
    return union_all(
        report_dfs[table_name].selectExpr(
            f"'{metric}' AS metric", f"CAST({metric_expr} AS double) AS value"
        )
        for metric, (table_name, metric_expr) in HEADLINES.items()
    )
