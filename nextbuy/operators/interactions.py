"""Session-item interaction weights used to train the factor model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    rint,
    try_divide,
)

from nextbuy.functions.events import is_search, is_view, repeats, session_keys
from nextbuy.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from nextbuy.operators.joins import lookup_join, join_on_session
from nextbuy.operators.sessions import (
    attach_language,
    purchase_labels,
    session_language,
)
from nextbuy.scratch import spool

# Weight of a purchase relative to one view, and the decay rate of a view's weight per day or hour of age.
BUY_WEIGHT = 200
DECAY = 0.02

WEIGHTINGS = ("count", "decayed", "normalized")


def count_views(events_df: DataFrame) -> DataFrame:
    """Count ``views`` per session and item."""
    grouped_views = events_df.filter(is_view()).groupBy(
        *session_keys(events_df), "item_id"
    )
    return grouped_views.agg(F.sum(repeats(events_df)).alias("views"))


def with_recency_weights(events_df: DataFrame, decay: float = DECAY) -> DataFrame:
    """Return the view events with ``day_weight`` and ``hour_weight``, each computed as ``(1 - decay) ** age``.

    Age is measured from the session's last timestamped view by position. Days are rounded half to even; hours are
    not rounded. Views with a null timestamp get zero weight.
    """
    keys = session_keys(events_df)
    views_df = events_df.filter(is_view())
    timestamped_df = views_df.dropna(subset="event_timestamp")
    last_views_df = timestamped_df.groupBy(*keys).agg(
        max_by("event_timestamp", "pos").alias("last_view")
    )
    age_seconds = seconds_between(col("event_timestamp"), col("last_view"))

    def decay_weight(periods: Column) -> Column:
        return coalesce(F.pow(lit(1 - decay), periods), lit(0.0))

    weight_cols = {
        "day_weight": decay_weight(rint(age_seconds / SECONDS_PER_DAY)),
        "hour_weight": decay_weight(age_seconds / SECONDS_PER_HOUR),
    }
    return (
        join_on_session(views_df, last_views_df)
        .withColumns(weight_cols)
        .drop("last_view")
    )


def decayed_view_weights(events_df: DataFrame, decay: float = DECAY) -> DataFrame:
    """Count views and sum their recency weights per session and item; see ``with_recency_weights``."""
    weight_sums = [F.sum(name).alias(name) for name in ("day_weight", "hour_weight")]
    grouped_views = with_recency_weights(events_df, decay).groupBy(
        *session_keys(events_df), "item_id"
    )
    return grouped_views.agg(count("*").alias("views"), *weight_sums)


def _purchase_weights(events_df: DataFrame, buy_weight: float) -> DataFrame:
    purchases_df = purchase_labels(events_df).withColumnRenamed(
        "item_bought", "item_id"
    )
    return purchases_df.withColumn("weight", lit(float(buy_weight)))


def build_interaction_matrix(
    events_df: DataFrame, buy_weight: float | None = None, decay: float | None = None
) -> DataFrame:
    """Return one row per session and viewed or bought item, with its ``views`` and ``weight``.

    Each view has weight 1, or its ``day_weight`` if ``decay`` is given. A purchase adds ``buy_weight``; purchases
    are ignored if it is not set.
    """
    keys = session_keys(events_df)
    view_count = repeats(events_df)
    views_df = (
        events_df.filter(is_view())
        if decay is None
        else with_recency_weights(events_df, decay)
    )
    weight = view_count * (1.0 if decay is None else col("day_weight"))
    interactions_df = views_df.select(
        *keys, "item_id", view_count.alias("views"), weight.alias("weight")
    )
    if buy_weight:
        interactions_df = interactions_df.unionByName(
            _purchase_weights(events_df, buy_weight).withColumn("views", lit(0))
        )
    return interactions_df.groupBy(*keys, "item_id").agg(
        F.sum("views").alias("views"), F.sum("weight").alias("weight")
    )


def normalize_weights(
    interactions_df: DataFrame, output_col: str = "weight"
) -> DataFrame:
    """Divide each weight by its session's total and store the result in ``output_col``."""
    keys = session_keys(interactions_df)
    totals_df = interactions_df.groupBy(*keys).agg(F.sum("weight").alias("total"))
    return (
        lookup_join(interactions_df, totals_df, keys)
        .withColumn(output_col, try_divide("weight", "total"))
        .drop("total")
    )


def weighted_interactions(
    events_df: DataFrame, weighting: str, buy_weight: float | None = None
) -> DataFrame:
    """Build the interaction matrix using one of the ``WEIGHTINGS`` schemes."""
    if weighting not in WEIGHTINGS:
        raise ValueError(
            f"The weighting must be one of {WEIGHTINGS}, not {weighting!r}."
        )
    matrix_df = build_interaction_matrix(
        events_df, buy_weight, DECAY if weighting == "decayed" else None
    )
    return normalize_weights(matrix_df) if weighting == "normalized" else matrix_df


def interaction_rows(
    events_df: DataFrame, buy_weight: float | None = None, with_search: bool = False
) -> DataFrame:
    """Union view counts with optional weighted purchases and raw searches. Only searches keep their ``pos``."""
    keys = session_keys(events_df)
    interactions_df = count_views(events_df).select(
        *keys,
        lit(None).cast("int").alias("pos"),
        lit("view").alias("event_type"),
        "item_id",
        lit(None).cast("string").alias("search_text"),
        col("views").cast("double").alias("weight"),
    )
    if buy_weight:
        purchases_df = _purchase_weights(events_df, buy_weight).withColumn(
            "event_type", lit("buy")
        )
        interactions_df = interactions_df.unionByName(
            purchases_df, allowMissingColumns=True
        )
    if with_search:
        searches_df = events_df.filter(is_search()).select(
            *keys, "pos", "event_type", "search_text"
        )
        interactions_df = interactions_df.unionByName(
            searches_df, allowMissingColumns=True
        )
    return interactions_df


def dataset_shape(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return exact counts of rows, sessions, items and matrix entries per language, and per dataset if present."""
    group_cols = [*session_keys(events_df)[:-1], "lang"]
    sessions_df = spool(session_language(events_df, catalog_df))
    session_counts_df = sessions_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_sessions")
    )
    pairs_df = attach_language(
        build_interaction_matrix(events_df, BUY_WEIGHT), sessions_df
    )
    pair_counts_df = pairs_df.groupBy(*group_cols).agg(
        count_distinct("item_id").alias("n_items"), count("*").alias("n_pairs")
    )
    return lookup_join(session_counts_df, pair_counts_df, group_cols).fillna(
        0, ["n_items", "n_pairs"]
    )
