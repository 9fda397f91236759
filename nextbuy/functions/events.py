"""Column expressions that define views, searches and sessions in the event table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, max_by, when


def session_keys(df: DataFrame) -> list[str]:
    """Return the key columns of a session. Session numbers are only unique within a dataset."""
    return ["dataset", "seq"] if "dataset" in df.columns else ["seq"]


def repeats(events: DataFrame) -> Column:
    """Return the event count per row: the ``repeats`` column if identical events were aggregated, otherwise 1."""
    return col("repeats") if "repeats" in events.columns else lit(1)


def event_kind() -> Column:
    """Return the event type, defaulting to ``buy`` when null."""
    return coalesce("event_type", lit("buy"))


def is_view() -> Column:
    """Return true for view events with a non-null ``item_id``."""
    return (col("event_type") == "view") & col("item_id").isNotNull()


def is_search() -> Column:
    """Return true for search events, with or without query text."""
    return col("event_type") == "search"


def viewed_item() -> Column:
    """Return ``item_id`` for view events and null for all other rows."""
    return when(col("event_type") == "view", col("item_id"))


def event_item() -> Column:
    """Return the viewed item, falling back to the purchased item."""
    return coalesce("item_id", "item_bought")


def last_purchase() -> Column:
    """Aggregate a session's events into its purchase: the last non-null ``item_bought`` by position."""
    return max_by("item_bought", when(col("item_bought").isNotNull(), col("pos")))


def equals_non_null(left: Column, right: Column) -> Column:
    """Compare two columns for equality, returning false if either or both are null."""
    return coalesce(left == right, lit(False))


def history_length(history: Column | str) -> Column:
    """Return the number of events in a history array, or null if the array is null."""
    return array_size(history)
