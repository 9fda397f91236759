"""Session-level aggregates: purchase, activity and language.

These use aggregations rather than windows, so sessions of any length are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from nextbuy.functions.events import (
    is_search,
    is_view,
    last_purchase,
    repeats,
    session_keys,
    viewed_item,
)
from nextbuy.operators.catalog import attach_item_fields
from nextbuy.operators.joins import lookup_join, join_on_session
from nextbuy.operators.statistics import quantiles
from nextbuy.settings import ALL_LANGUAGES, DEFAULT_LANGUAGE

# Sessions with at most this many views carry too little signal for the factor model.
FEW_VIEWS = 3


def purchase_labels(events: DataFrame) -> DataFrame:
    """Return the ``item_bought`` of each session that has a purchase."""
    purchases = events.filter(col("item_bought").isNotNull())
    return purchases.groupBy(*session_keys(events)).agg(
        last_purchase().alias("item_bought")
    )


def _activity_aggregates(events: DataFrame) -> list[Column]:
    weight = repeats(events)
    return [
        F.sum(weight).alias("n_rows"),
        F.sum(when(is_view(), weight).otherwise(0)).alias("views"),
        F.sum(when(is_search(), weight).otherwise(0)).alias("searches"),
    ]


def session_activity(events: DataFrame) -> DataFrame:
    """Count the rows, views and searches in each session."""
    return events.groupBy(*session_keys(events)).agg(*_activity_aggregates(events))


def session_language(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infer each session's language, and include the counts from ``session_activity``.

    Each view of a catalog item is one vote for that item's language, with ties broken by the smaller language code.
    ``lang_seq`` is the most voted language, or null with no ``votes``; ``lang`` falls back to the default language.
    """
    keys = session_keys(events)
    totals = [F.sum(name).alias(name) for name in ("n_rows", "views", "searches")]
    per_item = events.groupBy(*keys, viewed_item().alias("item_id")).agg(
        *_activity_aggregates(events)
    )
    per_language = (
        attach_item_fields(per_item, catalog, ["item_lang"])
        .groupBy(*keys, "item_lang")
        .agg(*totals)
    )

    votes = when(col("item_lang").isNotNull(), col("views")).otherwise(0)
    top_lang = min_by("item_lang", struct(-votes, "item_lang"))
    sessions = per_language.groupBy(*keys).agg(
        top_lang.alias("lang_seq"), F.max(votes).alias("votes"), *totals
    )
    return sessions.withColumn("lang", coalesce("lang_seq", lit(DEFAULT_LANGUAGE)))


def attach_language(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Join ``lang_seq`` and ``lang`` from ``session_language`` onto each session's events or aggregated counts."""
    keys = session_keys(languages)
    lang_lookup = languages.select(*keys, "lang_seq", "lang")
    return (
        join_on_session(rows, lang_lookup)
        if "pos" in rows.columns
        else lookup_join(rows, lang_lookup, keys)
    )


def filter_language(rows: DataFrame, lang: str = ALL_LANGUAGES) -> DataFrame:
    """Keep the sessions of one language, or of all. Partition pruning applies to tables partitioned by language."""
    if "lang" not in rows.columns:
        rows = rows.withColumn("lang", coalesce("lang_seq", lit(DEFAULT_LANGUAGE)))
    return rows if lang == ALL_LANGUAGES else rows.filter(col("lang") == lang)


def low_activity_sessions(events: DataFrame, max_views: int = FEW_VIEWS) -> DataFrame:
    """Return the sessions with at most ``max_views`` views, including those with none."""
    sessions = session_activity(events).filter(col("views") <= max_views)
    return sessions.select(
        *session_keys(events),
        "views",
        "searches",
        (col("views") == 0).alias("no_views")
    )


def high_risk_sessions(
    scores: DataFrame, score_col: str, level: float = 0.9
) -> DataFrame:
    """Return the rows that score strictly above the exact ``level`` quantile, which is added as ``threshold``."""
    (threshold,) = quantiles(scores, score_col, [level])
    return scores.withColumn("threshold", lit(threshold).cast("double")).filter(
        col(score_col) > col("threshold")
    )


def route_sessions(
    events: DataFrame, catalog: DataFrame, max_views: int = FEW_VIEWS
) -> DataFrame:
    """Route each session to a recommender: ``search``, ``als`` or ``top_sellers``."""
    route = (
        when((col("searches") > 0) & (col("views") <= max_views), "search")
        .when(col("views") > 0, "als")
        .otherwise("top_sellers")
    )
    sessions = session_language(events, catalog)
    return sessions.select(
        *session_keys(events), "views", "searches", "lang", route.alias("route")
    )
