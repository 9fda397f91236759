"""Operators that reshape, backfill, merge and explain ranked recommendation lists.

Until they are written, lists stay in long format: one row per ``seq`` and 1-based ``rank``, with an ``item_id`` and
a ``score``. ``by`` names additional key columns that distinguish a session's lists, such as the recommender.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from nextbuy.functions.events import event_item, event_kind, viewed_item
from nextbuy.functions.lists import collect_by_rank
from nextbuy.operators.catalog import attach_item_fields
from nextbuy.operators.joins import lookup_join, join_on_session, union_all
from nextbuy.operators.statistics import share
from nextbuy.scratch import literal_table, spool
from nextbuy.settings import ALL_LANGUAGES, LIST_LENGTH

_RECOMMENDERS_PER_BUCKET = 1000


def top_score() -> Column:
    """Return an aggregate expression for a list's score at rank 1."""
    return F.max(when(col("rank") == 1, col("score"))).alias("top_score")


def recs_to_wide(
    recs: DataFrame, by: Sequence[str] = (), k: int = LIST_LENGTH
) -> DataFrame:
    """Pivot to one row per list with ``item_1`` to ``item_k``, and ``top_score`` if scored. Missing ranks are null."""
    score_aggs = [top_score()] if "score" in recs.columns else []
    lists = recs.groupBy(*by, "seq").agg(
        collect_by_rank("item_id", k).alias("items"), *score_aggs
    )
    item_exprs = [f"items[{index}] AS item_{index + 1}" for index in range(k)]
    return lists.selectExpr(
        *by, "seq", *item_exprs, *(["top_score"] if score_aggs else [])
    )


def wide_to_recs(
    wide_df: DataFrame, by: Sequence[str] = (), k: int = LIST_LENGTH
) -> DataFrame:
    """Unpivot to one row per non-null item. This is the inverse of ``recs_to_wide``."""
    items = array(*[f"item_{rank}" for rank in range(1, k + 1)])
    exploded = wide_df.select(
        *by, "seq", posexplode(items).alias("index", "item_id")
    ).dropna(subset="item_id")
    return exploded.selectExpr(*by, "seq", "index + 1 AS rank", "item_id")


def decode_items(
    encoded: DataFrame, item_map: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Decode ``item_codes`` arrays, as returned by systems that use exported factors, into ranked item ids.

    A ``scores`` array becomes one ``score`` per rank, and other columns are passed through. A code missing from
    ``item_map`` keeps its rank and gets a null id. ``by`` names the key columns that distinguish multiple mappings.
    """
    exploded = encoded.select(
        "*", posexplode("item_codes").alias("index", "item_code")
    ).drop("item_codes")
    if "scores" in encoded.columns:
        exploded = exploded.withColumn("score", get("scores", col("index"))).drop(
            "scores"
        )
    decoded = lookup_join(
        exploded, item_map.select(*by, "item_code", "item_id"), [*by, "item_code"]
    )
    return decoded.withColumn("rank", col("index") + 1).drop("index")


def add_missing_lists(
    recs: DataFrame, expected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of the ``expected`` lists, with one null placeholder row for each missing list."""
    return expected.join(recs, [*by, "seq"], "left")


def expected_lists(recs: DataFrame, recommender_col: str) -> DataFrame:
    """Return the expected list keys: every recommender in ``recommender_col`` paired with every session in ``recs``.

    Recommender names are hashed into buckets of bounded size (usually just one). Each session is joined to every
    bucket, and the names are then exploded.
    """
    names = spool(recs.select(recommender_col).distinct())
    num_buckets = max(1, math.ceil(names.count() / _RECOMMENDERS_PER_BUCKET))
    buckets = names.groupBy(
        pmod(F.hash(recommender_col), num_buckets).alias("roster")
    ).agg(collect_list(recommender_col).alias("names"))
    sessions = (
        recs.select("seq")
        .distinct()
        .withColumn("roster", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    return lookup_join(sessions, buckets, "roster").select(
        explode("names").alias(recommender_col), "seq"
    )


def _ranked_items() -> Column:
    return sort_array(collect_list(struct("rank", "item_id")))


def fill_with_top_sellers(
    recs: DataFrame, expected: DataFrame, top_sellers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Backfill each ``expected`` list missing from ``recs`` with the top sellers, with ``source`` ``top_sellers``.

    If ``top_sellers`` has per-language lists, a session gets the one for its ``lang``, or else the overall list.
    """
    df = add_missing_lists(recs, expected, by)
    if "lang" in top_sellers.columns:
        overall = (
            top_sellers.filter(col("lang") == ALL_LANGUAGES)
            .agg(_ranked_items())
            .scalar()
        )
        df = lookup_join(
            df,
            top_sellers.groupBy("lang").agg(_ranked_items().alias("sellers")),
            "lang",
        )
        fallback = coalesce("sellers", overall)
    else:
        fallback = top_sellers.agg(_ranked_items()).scalar()
    is_missing = col("rank").isNull()
    filled = df.withColumns(
        {
            "source": when(is_missing, "top_sellers").otherwise(col("source")),
            "places": when(is_missing, fallback).otherwise(
                array(struct("rank", "item_id"))
            ),
        }
    )
    return (
        filled.drop("rank", "item_id", "sellers")
        .select("*", inline("places"))
        .drop("places")
    )


def top_seller_lists(sessions: DataFrame, top_sellers: DataFrame) -> DataFrame:
    """Recommend the top sellers to every session in ``sessions``."""
    empty_df = literal_table(
        sessions.sparkSession,
        [],
        "seq long, source string, rank int, item_id long, score double",
    )
    return fill_with_top_sellers(empty_df, sessions.select("seq", "lang"), top_sellers)


def preferred_source(max_views: Column | int) -> Column:
    """Return a session's preferred recommender, based on its number of ``views``."""
    return when(col("views") <= max_views, "search").otherwise("als")


def union_sources(**recs_by_source: DataFrame) -> DataFrame:
    """Union the lists of several recommenders, using each keyword as the ``source`` value."""

    def with_source(source: str, recs: DataFrame) -> DataFrame:
        score = col("score") if "score" in recs.columns else lit(None).cast("double")
        return recs.select(
            "seq", lit(source).alias("source"), "rank", "item_id", score.alias("score")
        )

    return union_all(
        with_source(source, recs) for source, recs in recs_by_source.items()
    )


def recommend_hybrid(
    als_recs: DataFrame,
    search_recs: DataFrame,
    sessions: DataFrame,
    top_sellers: DataFrame,
    max_views: int = 0,
) -> DataFrame:
    """Select one single-source list per session. ``sessions`` must have ``lang`` and ``views`` columns.

    A session prefers its search list if it has at most ``max_views`` views or is flagged ``high_risk``, and its ALS
    list otherwise. If the preferred list is missing, it falls back to the other one, and then to the top sellers.
    """
    first_choice = preferred_source(max_views)
    if "high_risk" in sessions.columns:
        first_choice = when(col("high_risk"), "search").otherwise(first_choice)
    preferences = sessions.select("seq", first_choice.alias("first_choice"))
    candidates = union_sources(als=als_recs, search=search_recs).join(
        preferences, "seq"
    )
    is_preferred = col("source") == col("first_choice")
    chosen = candidates.withColumn(
        "chosen", is_preferred == F.max(is_preferred).over(Window.partitionBy("seq"))
    ).filter("chosen")
    recs = fill_with_top_sellers(
        chosen.drop("first_choice", "chosen"),
        sessions.select("seq", "lang"),
        top_sellers,
    )
    return recs.select("seq", "rank", "lang", "source", "item_id", "score")


def validate_one_list_per_session(
    recs: DataFrame, sessions: DataFrame, allow_missing: bool = False
) -> None:
    """Raise unless exactly the given sessions have a list, each from one source with consecutive ranks from 1."""
    lists = recs.groupBy("seq", "source").agg(
        sort_array(collect_list("rank")).alias("ranks")
    )
    is_consecutive = col("ranks") == sequence(lit(1), size("ranks"))
    checks = lists.groupBy("seq").agg(
        ((F.count("*") == 1) & bool_and(is_consecutive)).alias("sound")
    )
    joined = sessions.select("seq", lit(True).alias("expected")).join(
        checks, "seq", "full"
    )
    invalid = joined.filter(
        col("expected").isNull() | ~coalesce("sound", lit(allow_missing))
    )
    count, example = invalid.agg(F.count("*"), F.min("seq")).first()
    if count:
        raise ValueError(
            f"{count} sessions don't have exactly one list, for example session {example}."
        )


def slot_coverage(events: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Count, for each rank, the sessions that viewed too few distinct items to fill it."""
    session_items = events.select("seq", viewed_item().alias("item_id")).distinct()
    sessions = session_items.groupBy("seq").agg(
        least(F.count("item_id"), lit(k)).alias("filled")
    )
    rank_exprs = [
        f"struct({rank} AS rank, count_if(filled < {rank}) AS empty_sessions)"
        for rank in range(1, k + 1)
    ]
    totals = sessions.selectExpr(
        f"array({', '.join(rank_exprs)}) AS places",
        "count(*) AS sessions",
        f"sum({k} - filled) AS empty",
    )
    ranks = totals.select("*", inline("places"))
    return ranks.select(
        "rank",
        "empty_sessions",
        share("empty_sessions", "sessions").alias("empty_share"),
        share("empty", k * col("sessions")).alias("overall_empty_share"),
    )


def explain_recs(
    recs: DataFrame, events: DataFrame, catalog: DataFrame, recommender_col: str
) -> DataFrame:
    """Build an audit table of recommended items and their sessions' event histories, with titles and domains.

    ``recommender_col`` is the column of ``recs`` that identifies the recommender.
    """
    recommended = recs.selectExpr(
        "seq",
        "'recommended' AS kind",
        f"`{recommender_col}` AS origin",
        "rank AS place",
        "item_id",
        "score",
    )
    history = join_on_session(
        events, recs.select("seq").distinct(), "left_semi"
    ).select(
        "seq",
        lit("history").alias("kind"),
        event_kind().alias("origin"),
        col("pos").alias("place"),
        event_item().alias("item_id"),
        "search_text",
    )
    combined = recommended.unionByName(history, allowMissingColumns=True)
    enriched = attach_item_fields(combined, catalog, ["title", "domain_id"])
    return enriched.select(
        "seq",
        "kind",
        "origin",
        "place",
        "item_id",
        "title",
        "domain_id",
        "search_text",
        "score",
    )
