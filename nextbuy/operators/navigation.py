"""Statistics relating views to purchases, by item condition, item and domain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    when,
)

from nextbuy.functions.events import event_kind, is_view, session_keys, viewed_item
from nextbuy.operators.catalog import attach_domain, attach_item_fields
from nextbuy.operators.interactions import count_views
from nextbuy.operators.joins import lookup_join, salted_lookup_join
from nextbuy.operators.ordering import top_k
from nextbuy.operators.sessions import purchase_labels
from nextbuy.operators.statistics import share, value_shares
from nextbuy.settings import LIST_LENGTH

CONDITIONS = ("new", "used")


def _views_and_purchases(events_df: DataFrame) -> DataFrame:
    """Return one row per view and per purchase, with 0/1 indicator columns ``views`` and ``purchases``."""
    views_df = events_df.filter(is_view()).selectExpr(
        "seq", "item_id", "1 AS views", "0 AS purchases"
    )
    return views_df.union(
        purchase_labels(events_df).selectExpr("seq", "item_bought", "0", "1")
    )


def _item_event_counts(events_df: DataFrame) -> DataFrame:
    """Count ``views`` and ``purchases`` per item, so that the catalog is joined once per item."""
    totals = [F.sum(name).alias(name) for name in ("views", "purchases")]
    return _views_and_purchases(events_df).groupBy("item_id").agg(*totals)


def condition_shares(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute each item condition's share of the catalog, of views and purchases, and of purchases alone."""
    items_df = catalog_df.select("item_id", "item_condition").join(
        _item_event_counts(events_df), "item_id", "left"
    )
    scopes_df = items_df.selectExpr(
        "item_condition",
        "1L AS catalog",
        "views + purchases AS views_and_purchases",
        "purchases",
    )
    counts_df = scopes_df.unpivot("item_condition", None, "scope", "times").filter(
        col("times") > 0
    )
    return value_shares(counts_df, "item_condition", by=["scope"], weight=col("times"))


def session_condition_mix(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the shares of new and used items in each session's views and purchase; null for an absent condition."""
    known_items_df = catalog_df.dropna(subset="item_condition")
    interactions_df = attach_item_fields(
        _views_and_purchases(events_df), known_items_df, ["item_condition"], "inner"
    )
    share_cols = [
        share(F.sum(when(col("item_condition") == condition, 1)), count("*")).alias(
            f"{condition}_share"
        )
        for condition in CONDITIONS
    ]
    return interactions_df.groupBy("seq").agg(count("*").alias("n_known"), *share_cols)


def item_hit_rates(events_df: DataFrame) -> DataFrame:
    """Compute the count and share of non-search events, and of their sessions, that view the item later bought."""
    pair_counts_df = (
        events_df.filter(event_kind() != "search")
        .groupBy("seq", viewed_item().alias("viewed"))
        .count()
    )
    hits = when(col("viewed") == col("item_bought"), col("count")).otherwise(0)
    labelled_df = lookup_join(pair_counts_df, purchase_labels(events_df), "seq")
    sessions_df = labelled_df.groupBy("seq").agg(
        F.sum("count").alias("events"), F.sum(hits).alias("hits")
    )
    n_events, hit_events = (
        coalesce(F.sum(name), lit(0)) for name in ("events", "hits")
    )
    hit_sessions = count_if(col("hits") > 0)
    return sessions_df.agg(
        n_events.alias("n_events"),
        hit_events.alias("hit_events"),
        share(hit_events, n_events).alias("event_share"),
        count("*").alias("sessions"),
        hit_sessions.alias("hit_sessions"),
        share(hit_sessions, count("*")).alias("session_share"),
    )


def viewed_domains(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count ``views`` per session and domain."""
    views_df = attach_domain(count_views(events_df), catalog_df, how="inner")
    return views_df.groupBy(*session_keys(events_df), "domain_id").agg(
        F.sum("views").alias("views")
    )


def domain_hit_rate(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the count and share of purchasing sessions that viewed the purchased item's domain."""
    purchases_df = attach_domain(purchase_labels(events_df), catalog_df, "item_bought")
    sessions_df = purchases_df.join(
        viewed_domains(events_df, catalog_df), ["seq", "domain_id"], "left"
    )
    counts_df = sessions_df.agg(
        count("*").alias("sessions"), count("views").alias("hit_sessions")
    )
    return counts_df.withColumn("share", share("hit_sessions", "sessions"))


def domain_overlap(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the domains with only views, only purchases, and both."""
    domains_df = (
        attach_domain(_item_event_counts(events_df), catalog_df, how="inner")
        .groupBy("domain_id")
        .agg(
            (F.sum("views") > 0).alias("viewed"),
            (F.sum("purchases") > 0).alias("bought"),
        )
    )
    return domains_df.selectExpr(
        "count_if(viewed AND NOT bought) AS viewed_only",
        "count_if(bought AND NOT viewed) AS bought_only",
        "count_if(viewed AND bought) AS viewed_and_bought",
    )


def top_bought_domains(
    events_df: DataFrame, catalog_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` domains by ``purchases``, breaking ties by ascending ``domain_id``."""
    purchases_df = attach_domain(
        purchase_labels(events_df).groupBy("item_bought").count(),
        catalog_df,
        "item_bought",
        how="inner",
    )
    domains_df = purchases_df.groupBy("domain_id").agg(
        F.sum("count").alias("purchases")
    )
    return top_k(domains_df, [], [desc("purchases"), "domain_id"], k).select(
        "rank", "domain_id", "purchases"
    )


def top_domain_sizes(
    events_df: DataFrame, catalog_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``top_bought_domains`` with each domain's item count as ``catalog_items``."""
    domain_sizes_df = catalog_df.groupBy("domain_id").agg(
        count("*").alias("catalog_items")
    )
    return lookup_join(
        top_bought_domains(events_df, catalog_df, k),
        domain_sizes_df,
        "domain_id",
        "inner",
    )


def targets_by_viewed_domain(
    events_df: DataFrame, catalog_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return, per domain, the top ``k`` items bought by the ``sessions`` that viewed that domain."""
    labelled_df = lookup_join(
        viewed_domains(events_df, catalog_df),
        purchase_labels(events_df),
        "seq",
        "inner",
    )
    session_counts_df = labelled_df.groupBy(
        "domain_id", col("item_bought").alias("item_id")
    ).agg(count("*").alias("sessions"))
    top_items_df = top_k(
        session_counts_df, ["domain_id"], [desc("sessions"), "item_id"], k
    )
    return top_items_df.select("domain_id", "rank", "item_id", "sessions")


def approx_domain_reach(
    events_df: DataFrame, catalog_df: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute the exact view count and HyperLogLog estimates of distinct sessions and items per domain.

    The standard error is ``1.04 / sqrt(2 ** precision)``, 0.8% by default, and small counts are exact.
    """

    def estimate_distinct(column: str) -> Column:
        sketch = hll_sketch_agg(column, precision)
        # A merged sketch is estimated from its registers alone, so the self-union makes the result order-independent.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    # Sketch aggregation sorts each task's rows, so salt the join to spread a promoted item's views across tasks.
    views_df = events_df.filter(is_view())
    key_counts_df = views_df.groupBy("item_id").agg(count("*").alias("size"))
    item_domains_df = catalog_df.dropna(subset="domain_id").select(
        "item_id", "domain_id"
    )
    domain_views_df = salted_lookup_join(
        views_df, item_domains_df, ["item_id"], key_counts_df, ["seq", "pos"], "inner"
    )
    return domain_views_df.groupBy(*session_keys(events_df)[:-1], "domain_id").agg(
        count("*").alias("views"),
        estimate_distinct("seq").alias("approx_sessions"),
        estimate_distinct("item_id").alias("approx_items"),
    )
