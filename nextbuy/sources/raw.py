"""Parsers for the raw JSON Lines session and catalog files.

Every input line produces a row with a ``status``. Rejected lines also retain their raw text for the quarantine table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, regexp_replace, when

from nextbuy.functions.events import history_length
from nextbuy.functions.parsing import parse_json_object, parse_number
from nextbuy.sources.files import require_path
from nextbuy.sources.lines import read_lines

DATASETS = ("train", "test")

# event_info is an item ID for views and a query for searches, and prices are often quoted, so both are read as strings.
RAW_SESSION_SCHEMA = "user_history array<struct<event_info: string, event_timestamp: string, event_type: string>>, item_bought long"
RAW_CATALOG_SCHEMA = "item_id long, title string, domain_id string, category_id string, price string, condition string"

# Spark would normalize an unquoted search query like 1.50 to 1.5, so numbers other than plain integers are quoted first.
_UNQUOTED_DECIMAL = r'("event_info"\s*:\s*)(?=-?[0-9]++[.eE]|-0)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}])'


def _is_accepted() -> Column:
    return col("status") == "ok"


def parse_sessions(lines: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Parse each ``raw_line`` of a ``dataset`` into a nested session record, using ``line_no`` as its ``seq``.

    ``status`` is the first match among ``unknown_dataset`` (not in ``datasets``), ``malformed`` (not a single JSON
    object), ``no_history`` (no array of objects), ``no_label`` (training row without an integer label) and ``ok``.
    """
    history = col("record.user_history")
    label = col("record.item_bought")
    is_train = col("dataset") == "train"
    status = (
        when(~col("dataset").isin(*datasets), "unknown_dataset")
        .when(col("record").isNull(), "malformed")
        .when(
            history.isNull() | exists(history, lambda event: event.isNull()),
            "no_history",
        )
        .when(is_train & label.isNull(), "no_label")
        .otherwise("ok")
    )
    quoted = lines.withColumn(
        "quoted", regexp_replace("raw_line", _UNQUOTED_DECIMAL, '$1"$2"')
    )
    parsed = quoted.withColumn(
        "record", parse_json_object(col("quoted"), RAW_SESSION_SCHEMA)
    )
    return parsed.withColumn("status", status).select(
        "dataset",
        col("line_no").alias("seq"),
        "status",
        when(_is_accepted(), history_length(history)).alias("history_length"),
        when(_is_accepted() & is_train, label).alias("item_bought"),
        when(_is_accepted(), history).alias("user_history"),
        when(~_is_accepted(), col("raw_line")).alias("raw_line"),
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse rows with ``line_no`` and ``raw_line`` into typed item records. Unparseable prices become null.

    ``status`` is the first match among ``malformed``, ``no_item_id``, ``no_category`` and ``ok``.
    """
    status = (
        when(col("record").isNull(), "malformed")
        .when(col("record.item_id").isNull(), "no_item_id")
        .when(col("record.category_id").isNull(), "no_category")
        .otherwise("ok")
    )
    parsed = lines.withColumn(
        "record", parse_json_object(col("raw_line"), RAW_CATALOG_SCHEMA)
    )
    return parsed.withColumn("status", status).select(
        "line_no",
        "status",
        *[
            f"record.{name}"
            for name in ("item_id", "title", "domain_id", "category_id")
        ],
        parse_number(col("record.price")).alias("price"),
        col("record.condition").alias("item_condition"),
        when(~_is_accepted(), col("raw_line")).alias("raw_line"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected session or catalog lines to quarantine, with their line number and rejection reason."""
    key_cols = (
        ["dataset", col("seq").alias("line_no")]
        if "seq" in parsed.columns
        else ["line_no"]
    )
    return parsed.filter(~_is_accepted()).select(
        *key_cols, col("status").alias("reason"), "raw_line"
    )


def read_sessions(
    spark: SparkSession,
    path: str,
    dataset: str,
    numbered: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Read and parse one dataset's raw session files. ``limit`` keeps only the first N lines, for trial runs."""
    lines = read_lines(
        spark, require_path(spark, path, f"The raw {dataset} dataset"), numbered
    )
    if limit is not None:
        lines = lines.filter(col("line_no") < limit)
    return parse_sessions(lines.withColumn("dataset", lit(dataset)), [dataset])


def read_catalog(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read and parse the raw catalog files."""
    return parse_catalog(
        read_lines(spark, require_path(spark, path, "The raw catalog"), numbered)
    )
