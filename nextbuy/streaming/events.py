"""Streaming jobs that maintain event tables and per-session aggregates. Each returns its table once the stream ends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextbuy.functions.events import event_kind, is_view
from nextbuy.functions.text import site_code
from nextbuy.operators.events import with_event_gaps, flag_bought_views, propagate_label
from nextbuy.operators.histories import build_session_events
from nextbuy.operators.interactions import BUY_WEIGHT, build_interaction_matrix
from nextbuy.operators.sessions import FEW_VIEWS, purchase_labels, route_sessions
from nextbuy.scratch import spool, stage
from nextbuy.sources.raw import parse_sessions, rejected_lines
from nextbuy.sources.tables import EVENT_FIELDS
from nextbuy.streaming.runner import StreamRunner
from nextbuy.streaming.sinks import ChangedSessions


def ingest_live_sessions(runner: StreamRunner, catalog: DataFrame) -> DataFrame:
    """Flatten incoming raw session lines into the event table and quarantine invalid lines."""
    events = runner.table(
        "events",
        f"dataset string, {EVENT_FIELDS}, time_diff long, lang_seq string, item_bought long, in_nav boolean",
    )
    quarantine = runner.table(
        "quarantine", "dataset string, line_no long, reason string, raw_line string"
    )
    # Language detection only needs the category's site code, which keeps the lookup table joined in each batch small.
    site_lookup = spool(
        catalog.select("item_id", site_code("category_id").alias("category_id"))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = spool(batch_df)
        quarantine.append(rejected_lines(sessions), batch_id)
        events.append(build_session_events(sessions, site_lookup), batch_id)

    runner.for_each_batch(parse_sessions(runner.stream), append_batch)
    return events.read()


def upsert_events(runner: StreamRunner) -> DataFrame:
    """Upsert one row per event, recomputing time gaps and labels when late events or the purchase arrive.

    The target table deduplicates redelivered events by key. It stores each row's original ``item_bought`` as
    ``logged_purchase``, so that the session label can be recomputed.
    """
    schema = f"{EVENT_FIELDS}, time_diff long, item_bought long, in_nav boolean, logged_purchase long"
    table = runner.table("events", schema, ["seq", "pos"])

    def merge_batch(
        batch_df: DataFrame, changed: ChangedSessions, batch_id: int
    ) -> None:
        existing = table.read(changed, before=batch_id).withColumn(
            "item_bought", col("logged_purchase")
        )
        history = stage(existing.select(*batch_df.columns).union(batch_df).distinct())
        with_gaps = with_event_gaps(history).withColumn(
            "logged_purchase", col("item_bought")
        )
        table.replace_sessions(
            flag_bought_views(propagate_label(with_gaps, purchase_labels(history))),
            changed,
            batch_id,
        )

    runner.for_each_change(
        runner.stream.withColumn("event_type", event_kind()), runner.stream, merge_batch
    )
    return table.read().drop("logged_purchase")


def upsert_interactions(
    runner: StreamRunner, buy_weight: float = BUY_WEIGHT
) -> DataFrame:
    """Upsert the session-item interaction weights of live sessions for the next training run."""
    table = runner.table(
        "interactions",
        "seq long, item_id long, views long, weight double",
        ["seq", "item_id"],
    )
    events = runner.stream.filter(is_view() | col("item_bought").isNotNull())
    event_cols = ["event_type", "item_id", "item_bought"]
    return runner.keep_per_session(
        events,
        event_cols,
        table,
        lambda counts: build_interaction_matrix(counts, buy_weight),
    )


def upsert_session_routes(
    runner: StreamRunner, catalog: DataFrame, max_views: int = FEW_VIEWS
) -> DataFrame:
    """Upsert each live session's activity counts, language and the recommender it is routed to."""
    table = runner.table(
        "routes",
        "seq long, views long, searches long, lang string, route string",
        ["seq"],
    )
    event_cols = ["event_type", "item_id"]
    return runner.keep_per_session(
        runner.stream,
        event_cols,
        table,
        lambda counts: route_sessions(counts, catalog, max_views),
    )
