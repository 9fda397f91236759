"""Jobs that label, enrich, filter and split stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from nextbuy.functions.events import event_kind, last_purchase
from nextbuy.operators import events, sampling, sessions
from nextbuy.operators.catalog import attach_domain
from nextbuy.operators.histories import summarize_utc_offsets
from nextbuy.settings import DEFAULT_LANGUAGE
from nextbuy.sources.outputs import resolve_output_dir, store
from nextbuy.sources.raw import parse_sessions
from nextbuy.sources.tables import Tables


def purchase_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ground-truth labels used for scoring: each training session's purchased item and its domain."""
    tables = Tables(spark, data_dir)
    labels_df = attach_domain(
        sessions.purchase_labels(tables.train), tables.catalog, "item_bought"
    )
    return store(labels_df, f"{resolve_output_dir(spark, out_dir)}/labels")


def session_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the language of every training and test session from the sites of the items it viewed."""
    tables = Tables(spark, data_dir)
    languages_df = sessions.session_language(
        events.union_datasets(tables.train, tables.test), tables.catalog
    )
    return languages_df.select("dataset", "seq", "lang_seq", "lang", "votes")


def events_by_language(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lang: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Write all events partitioned by session language, and return one language, or ``both``, for modelling.

    ``defaulted`` flags sessions that fell back to the default language because they viewed no catalog item.
    """
    tables = Tables(spark, data_dir)
    events_df = events.union_datasets(tables.train, tables.test)
    tagged_df = sessions.attach_language(
        events_df, sessions.session_language(events_df, tables.catalog)
    )
    stored_df = store(
        tagged_df.withColumn("event_type", event_kind()),
        f"{resolve_output_dir(spark, out_dir)}/events",
        ["lang"],
    )
    return sessions.filter_language(stored_df, lang).select(
        "dataset",
        "seq",
        "pos",
        "event_type",
        "item_id",
        "search_text",
        col("lang_seq").isNull().alias("defaulted"),
    )


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its session's purchased item, and flag views of that item and of its domain."""
    tables = Tables(spark, data_dir)
    labelled_df = events.flag_bought_views(
        events.attach_domains(tables.train, tables.catalog)
    )
    label_cols = [
        "item_bought",
        "bought_domain_id",
        "nav_domain_id",
        "in_nav",
        "in_nav_domain",
    ]
    return labelled_df.select(
        "seq", "pos", event_kind().alias("event_type"), *label_cols
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich view and purchase events with the item's price, condition, domain and language."""
    tables = Tables(spark, data_dir)
    item_cols = ["price", "item_condition", "domain_id", "item_lang"]
    return events.enrich_events(tables.train, tables.catalog, item_cols).select(
        "seq", "pos", "event_type", "item_id", *item_cols
    )


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive events in each training session."""
    return events.with_event_gaps(Tables(spark, data_dir).train).select(
        "seq", "pos", "gap_seconds", "time_diff"
    )


def time_zone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count UTC offsets in the raw sessions. Ingestion ignores them, so gaps are inaccurate in mixed-offset sessions."""
    return summarize_utc_offsets(
        parse_sessions(Tables(spark, data_dir).read("session_lines"))
    )


def searches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag searches and purchases with the site of the session's purchased item, for per-country text analysis."""
    tables = Tables(spark, data_dir)
    tagged_df = events.searches_by_country(tables.train, tables.catalog)
    return tagged_df.select(
        "seq", "pos", "event_type", "query_text", "item_bought", "country"
    )


def events_by_history_length(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training events sorted by ascending session length, so that length filters can skip most files."""
    sorted_df = events.order_events(Tables(spark, data_dir).train, "length")
    return store(
        sorted_df, f"{resolve_output_dir(spark, out_dir)}/events_by_history_length"
    )


def low_activity_sessions(
    spark: SparkSession, data_dir: str, max_views: int = sessions.FEW_VIEWS
) -> DataFrame:
    """Find the test sessions with too few views for the matrix factorization model."""
    return sessions.low_activity_sessions(Tables(spark, data_dir).test, max_views)


def high_risk_sessions(
    spark: SparkSession, data_dir: str, level: float = 0.9, risk: str | None = None
) -> DataFrame:
    """Select the sessions most likely to score zero NDCG, using external scores or stored ``risk`` estimates."""
    return sessions.high_risk_sessions(
        Tables(spark, data_dir).risk(risk), "ndcg_zero_pred", level
    )


def sample_sessions(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Downsample the training data to an exact-size random sample of whole sessions."""
    return sampling.sample_sessions(Tables(spark, data_dir).train, fraction, seed)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validation: float = 0.2,
    keep_train: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a training set, a holdout set without purchases, and the holdout labels. Return each session's role."""
    train_df = Tables(spark, data_dir).train
    output_dir = resolve_output_dir(spark, out_dir)
    split = sampling.holdout_split(train_df, validation, keep_train, seed)
    store(split.train, f"{output_dir}/train")
    store(split.holdout, f"{output_dir}/holdout")
    store(split.truth, f"{output_dir}/holdout_labels")
    return train_df.groupBy("seq").agg(
        split.role.alias("role"),
        count_if(event_kind() != "buy").alias("n_events"),
        when(split.role == "train", last_purchase()).alias("item_bought"),
    )


def combine_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the training and test events, offsetting test session ids to avoid collisions.

    Also writes the mapping from original to shifted test session ids, derived by splitting the combined table again.
    """
    tables = Tables(spark, data_dir)
    combined_df, offset = events.union_with_offset(tables.train, tables.test)
    _, test_df = events.split_by_offset(combined_df, offset)
    test_ids_df = test_df.select(
        "seq", (col("seq") + offset).alias("shifted_seq")
    ).distinct()
    store(test_ids_df, f"{resolve_output_dir(spark, out_dir)}/test_sessions")
    return combined_df.withColumns(
        {"event_type": event_kind(), "test_offset": lit(offset).cast("long")}
    )
