"""Skew-resistant joins for data where one session, item or text accounts for a large share of the rows."""

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from nextbuy.functions.events import session_keys
from nextbuy.functions.text import digest
from nextbuy.scratch import stage
from nextbuy.settings import get_task_count

# Minimum row count of a hot key. Hot keys beyond the salting limit each hold under a thousandth of the rows.
HOT_KEY_ROW_THRESHOLD = 20_000
_MAX_SALTED_KEYS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    Spark broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed partitions of ``df`` across
    several tasks. That skew-join optimization requires both sides to come directly from a shuffle, which is not the
    case when ``lookup_df`` was just aggregated by the join key. Null-safe equality partitions differently from any
    aggregate, so the optimization still applies. It also means that null keys match each other.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    key_counts_df: DataFrame,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup_join`` with explicit salting, for when the row count (``size``) of hot keys is cheap to compute.

    The rows of a hot key are distributed across all tasks by hashing ``salt_cols``, and its ``lookup_df`` row is
    replicated for each salt value. Other keys are joined unsalted.
    """
    # Identify hot keys by hash, which is compact but type-dependent. A collision only salts an extra key.
    key_hash = xxhash64(*[col(name).cast(df.schema[name].dataType) for name in on])
    hot_keys_df = (
        key_counts_df.filter(col("size") >= HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("size"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_key_hashes = [row[0] for row in hot_keys_df.select(key_hash).collect()]
    if not hot_key_hashes:
        return lookup_join(df, lookup_df, on, how)
    num_salts = when(
        key_hash.isin(hot_key_hashes), 4 * get_task_count(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def join_on_session(
    events_df: DataFrame, sessions_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join events to a table with one row per session, salting very long sessions.

    Only long sessions reach a high ``pos``, so Parquet predicate pushdown finds them without a full scan.
    """
    keys = session_keys(sessions_df)
    key_counts_df = (
        events_df.filter(col("pos") >= HOT_KEY_ROW_THRESHOLD)
        .groupBy(*keys)
        .agg((count("*") + HOT_KEY_ROW_THRESHOLD).alias("size"))
    )
    return salted_lookup_join(events_df, sessions_df, keys, key_counts_df, ["pos"], how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def filter_sessions(
    df: DataFrame, sessions_df: DataFrame, exclude: bool = False
) -> DataFrame:
    """Keep the rows whose session is in ``sessions_df``, or drop them if ``exclude`` is set."""
    keys = session_keys(sessions_df)
    return lookup_join(
        df,
        sessions_df.select(*keys).distinct(),
        keys,
        "left_anti" if exclude else "left_semi",
    )


def map_distinct(
    events_df: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an expensive transformation once per distinct value of ``columns`` and join the result back to the events.

    ``transform`` receives the distinct values with a fixed-size ``digest`` of each, and returns one row per digest
    with the new columns. This lets it explode a long text without duplicating that text on every row.
    """
    value_digest = digest(to_json(struct(*columns)))
    distinct_df = stage(
        events_df.groupBy(*columns)
        .agg(count("*").alias("size"))
        .withColumn("digest", value_digest)
    )
    keyed_df = events_df.withColumn("digest", value_digest)
    return salted_lookup_join(
        keyed_df, transform(distinct_df), ["digest"], distinct_df, ["seq", "pos"]
    ).drop("digest")
