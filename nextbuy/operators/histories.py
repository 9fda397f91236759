"""Flatten nested session histories into the event table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from nextbuy.functions.events import is_search
from nextbuy.functions.parsing import parse_integer
from nextbuy.functions.times import (
    parse_event_time,
    utc_offset,
    whole_seconds,
    within_day,
)
from nextbuy.operators.events import flag_bought_views
from nextbuy.operators.sessions import session_language


def append_purchase(sessions_df: DataFrame) -> DataFrame:
    """Append a ``buy`` entry with a null timestamp to every labelled history."""
    null_string = lit(None).cast("string")
    buy_event = struct(
        null_string.alias("event_info"),
        null_string.alias("event_timestamp"),
        lit("buy").alias("event_type"),
    )
    history = col("user_history")
    updated_history = when(col("item_bought").isNull(), history).otherwise(
        concat(history, array(buy_event))
    )
    return sessions_df.withColumn("user_history", updated_history)


def flatten_history(sessions_df: DataFrame) -> DataFrame:
    """Explode each history into one typed row per entry, in array order, keeping the session's other columns.

    The previous entry's timestamp is looked up within the array, so ``time_diff`` needs no shuffle.
    """
    passthrough_cols = [name for name in sessions_df.columns if name != "user_history"]
    entries = transform(
        "user_history",
        lambda entry, i: entry.withField(
            "previous", get("user_history", i - 1)["event_timestamp"]
        ),
    )
    exploded_df = sessions_df.select(
        *passthrough_cols, posexplode(entries).alias("pos", "entry")
    ).select(*passthrough_cols, "pos", "entry.*")
    event_time = parse_event_time("event_timestamp")
    event_info = col("event_info")
    return exploded_df.select(
        *passthrough_cols,
        "pos",
        "event_type",
        when(col("event_type") == "view", parse_integer(event_info)).alias("item_id"),
        when(is_search(), event_info).alias("search_text"),
        event_time.alias("event_timestamp"),
        within_day(
            whole_seconds(event_time) - whole_seconds(parse_event_time("previous"))
        ).alias("time_diff"),
    )


def build_session_events(
    sessions_df: DataFrame, catalog_df: DataFrame | None
) -> DataFrame:
    """Build the event table for valid sessions, with purchase rows, time gaps, language and label.

    The language is joined before exploding, while each session is a single row regardless of its length. Without
    ``catalog_df`` the language is null, and the whole step runs without a shuffle.
    """
    valid_df = sessions_df.filter(col("status") == "ok").select(
        "dataset", "seq", "user_history", "item_bought"
    )
    if catalog_df is None:
        valid_df = valid_df.withColumn("lang_seq", lit(None).cast("string"))
    else:
        raw_views_df = valid_df.select("dataset", "seq", inline("user_history")).filter(
            "event_type = 'view'"
        )
        views_df = raw_views_df.withColumn("item_id", parse_integer(col("event_info")))
        languages_df = session_language(views_df, catalog_df).select(
            "dataset", "seq", "lang_seq"
        )
        valid_df = valid_df.join(languages_df, ["dataset", "seq"], "left")
    events_df = flatten_history(append_purchase(valid_df))
    event_cols = [
        "event_type",
        "item_id",
        "search_text",
        "event_timestamp",
        "time_diff",
        "lang_seq",
        "item_bought",
    ]
    return flag_bought_views(events_df.select("dataset", "seq", "pos", *event_cols))


def summarize_utc_offsets(sessions_df: DataFrame) -> DataFrame:
    """Count events, sessions and sessions with mixed offsets per dataset and ``utc_offset``."""
    timestamps_df = sessions_df.select(
        "dataset", "seq", explode_outer("user_history.event_timestamp").alias("time")
    )
    counts_df = (
        timestamps_df.groupBy("dataset", "seq", utc_offset("time").alias("utc_offset"))
        .count()
        .dropna()
    )
    flagged_df = counts_df.withColumn(
        "mixed", count("*").over(Window.partitionBy("dataset", "seq")) > 1
    )
    return flagged_df.groupBy("dataset", "utc_offset").agg(
        F.sum("count").alias("events"),
        count("*").alias("sessions"),
        count_if("mixed").alias("mixed_sessions"),
    )
