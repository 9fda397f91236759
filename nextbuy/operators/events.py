"""Event-level operators: filtering, labelling, enrichment, time gaps, sorting and unions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from nextbuy.functions.events import (
    event_item,
    event_kind,
    is_search,
    is_view,
    equals_non_null,
    session_keys,
    viewed_item,
)
from nextbuy.functions.text import normalize_text, site_code
from nextbuy.functions.times import whole_seconds, within_day
from nextbuy.operators.catalog import attach_domain, attach_item_fields
from nextbuy.operators.joins import join_on_session
from nextbuy.operators.sessions import purchase_labels, session_activity

# Positions are 32-bit, so this bounds both the chunk size and the number of chunks per session.
POSITIONS_PER_CHUNK = 1 << 16


def select_events(
    events: DataFrame, event_types: Sequence[str], exclude: bool = False
) -> DataFrame:
    """Keep events of the given types, or drop them if ``exclude`` is set. A null type is treated as ``buy``."""
    matches_type = col("event_type").isin(*event_types)
    return events.withColumn("event_type", event_kind()).filter(
        ~matches_type if exclude else matches_type
    )


def propagate_label(events: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Join each session's purchased item, and any other ``labels`` columns, to all of its events."""
    labels = purchase_labels(events) if labels is None else labels
    return join_on_session(events.drop("item_bought"), labels)


def flag_bought_views(labelled_events: DataFrame) -> DataFrame:
    """Add ``in_nav``, which flags views of the item purchased in the same session."""
    return labelled_events.withColumn(
        "in_nav", equals_non_null(viewed_item(), col("item_bought"))
    )


def attach_domains(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label the events and add the purchased domain, the viewed domain and a flag for whether they match.

    Only views are joined to the catalog. All other events have a null join key, which would skew the shuffle.
    """
    labels = attach_domain(
        purchase_labels(events), catalog, "item_bought", "bought_domain_id"
    )
    views = attach_domain(events.filter(is_view()), catalog, name="nav_domain_id")
    non_views = events.filter(~is_view().eqNullSafe(True))
    labelled_events = propagate_label(
        views.unionByName(non_views, allowMissingColumns=True), labels
    )
    return labelled_events.withColumn(
        "in_nav_domain", equals_non_null(col("nav_domain_id"), col("bought_domain_id"))
    )


def enrich_events(
    events: DataFrame, catalog: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a unified ``item_id`` and its catalog ``fields`` to views and purchases. Searches are dropped."""
    item_events = select_events(events, ["search"], exclude=True).withColumn(
        "item_id", event_item()
    )
    return attach_item_fields(item_events, catalog, fields)


def searches_by_country(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return non-view events with the lowercased ``query_text`` and the session's purchase site as ``country``."""
    purchases = attach_domain(purchase_labels(events), catalog, "item_bought")
    labels = purchases.withColumn("country", site_code("domain_id")).drop("domain_id")
    query_text = normalize_text(when(is_search(), col("search_text")))
    return propagate_label(
        select_events(events, ["view"], exclude=True).withColumn(
            "query_text", query_text
        ),
        labels,
    )


def with_event_gaps(
    events: DataFrame, stretch_positions: int = POSITIONS_PER_CHUNK
) -> DataFrame:
    """Add ``gap_seconds`` since the session's previous event by position, and its within-day part, ``time_diff``.

    A window over whole sessions would sort a very long session, such as a crawler's, in a single task. To avoid this
    skew, sessions are split into chunks of ``stretch_positions`` positions, and each chunk's last timestamp is
    carried into the next chunk as a boundary row that sorts first.
    """
    keys = session_keys(events)
    chunked_events = events.withColumns(
        {
            "_stretch": floor(col("pos") / stretch_positions),
            "_second": whole_seconds(col("event_timestamp")),
        }
    )
    boundary_rows = (
        chunked_events.groupBy(*keys, "_stretch")
        .agg(max_by("_second", "pos").alias("_second"))
        .withColumn(
            "_stretch",
            lead("_stretch").over(Window.partitionBy(*keys).orderBy("_stretch")),
        )
        .dropna(subset="_stretch")
    )
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(asc_nulls_first("pos"))
    return (
        chunked_events.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("gap_seconds", col("_second") - lag("_second").over(chunk_window))
        .withColumn("time_diff", within_day(col("gap_seconds")))
        .dropna(subset="pos")
        .drop("_stretch", "_second")
    )


def order_events(events: DataFrame, sort_by: str) -> DataFrame:
    """Sort events for storage. Sort keys extend past the session key so long sessions can span range partitions.

    ``time`` orders each session by timestamp, nulls last. ``kind`` orders it by event type: views, then searches,
    then the purchase. ``length`` orders sessions shortest first, preserving event order within each.
    """
    keys = session_keys(events)
    if sort_by == "time":
        return events.orderBy(*keys, asc_nulls_last("event_timestamp"), "pos")
    if sort_by == "kind":
        return events.orderBy(*keys, event_kind().desc(), "pos", "item_id")
    if sort_by == "length":
        session_lengths = session_activity(events).select(
            *keys, col("n_rows").alias("history_length")
        )
        return join_on_session(events, session_lengths).orderBy(
            "history_length", *keys, "pos"
        )
    raise ValueError(
        f"Events can be ordered by 'time', 'kind' or 'length', not by {sort_by!r}."
    )


def union_datasets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test rows, keeping their session ids and adding a ``dataset`` column to distinguish them."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "*")
        for name, df in (("train", train), ("test", test))
    ]
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def union_with_offset(train: DataFrame, test: DataFrame) -> tuple[DataFrame, int]:
    """Union the train and test rows, offsetting test session ids to avoid collisions. Also returns the offset."""
    (offset,) = train.agg(coalesce(F.max("seq") + 1, lit(0))).first()
    return (
        train.unionByName(
            test.withColumn("seq", col("seq") + offset), allowMissingColumns=True
        ),
        offset,
    )


def split_by_offset(combined: DataFrame, offset: int) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_with_offset`` into train and test rows, restoring the original test session ids."""
    seq = col("seq")
    return combined.filter(seq < offset), combined.filter(seq >= offset).withColumn(
        "seq", seq - offset
    )
