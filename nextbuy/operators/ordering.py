"""Ranks, row numbers and order statistics that never move a whole table or large group into a single task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from nextbuy.operators.joins import lookup_join
from nextbuy.scratch import literal_table, spool, stage


def top_k(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, or of the whole table, with a 1-based rank in ``rank_col``.

    Each task keeps only ``k`` rows per group before the shuffle, so a skewed group costs no more than any other.
    """
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    window = Window.partitionBy(*by).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= k
    )


def latest_rows(rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``."""
    return top_k(rows, keys, [desc(version_col)], 1, "_newness").drop("_newness")


def add_row_numbers(
    rows: DataFrame,
    chunk_cols: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Add 0-based row numbers within each ``by`` group, for rows that are already ordered within chunks.

    A chunk is a contiguous run of rows read by one task, such as a file split or a range partition. Chunks are
    ordered by ``order_by`` and then by ``chunk_cols``, and their cumulative sizes give each one's starting offset.
    The rows are materialized first so that a task retry cannot number them differently.
    """
    keys = [*by, *chunk_cols]
    with_ids = spool(rows.withColumn("_stamp", monotonically_increasing_id()))
    sizes = with_ids.groupBy(*keys).agg(
        F.min("_stamp").alias("_first"), count("*").alias("_size")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*by).orderBy(*order_by, *chunk_cols)
    )
    offsets = sizes.select(
        *keys, (cumulative_size - col("_size") - col("_first")).alias("_shift")
    )
    joined = lookup_join(with_ids, spool(offsets), keys, "inner")
    return joined.withColumn(output_col, col("_stamp") + col("_shift")).drop(
        "_stamp", "_shift", *chunk_cols
    )


def dense_ids(
    rows: DataFrame, column: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct value of ``column`` to its 0-based dense rank within each ``by`` group."""
    ranges = (
        rows.select(*by, column)
        .distinct()
        .orderBy(*by, column)
        .withColumn("_range", spark_partition_id())
    )
    return add_row_numbers(ranges, ["_range"], output_col, by)


class SortedValues:
    """The non-null values of a column, sorted across the cluster for lookup by position.

    Duplicates are aggregated into counts before the sort, so even a very frequent value takes a single row.
    """

    def __init__(self, rows: DataFrame, column: Column | str):
        counts = (
            rows.select(column)
            .toDF("value")
            .dropna()
            .groupBy("value")
            .agg(count("*").alias("copies"))
        )
        self._ranges = stage(
            counts.orderBy("value").withColumn("part", spark_partition_id())
        )
        sizes = dict(
            sorted(self._ranges.groupBy("part").agg(F.sum("copies")).collect())
        )
        self._spans = {
            part: range(end - sizes[part], end)
            for part, end in zip(sizes, accumulate(sizes.values()))
        }
        self.count: int = sum(sizes.values())

    def at(self, positions: Iterable[int]) -> dict[int, Any]:
        """Return the value at each 0-based position. Out-of-range positions are omitted."""
        lookups = [
            (position, part, position - span.start)
            for position in set(positions)
            for part, span in self._spans.items()
            if position in span
        ]
        if not lookups:
            return {}
        targets = literal_table(
            self._ranges.sparkSession, lookups, "position long, part int, place long"
        )
        matches = (
            self._ranges.filter(col("part").isin([part for _, part, _ in lookups]))
            .withColumn(
                "reach",
                F.sum("copies").over(Window.partitionBy("part").orderBy("value")),
            )
            .join(targets, "part")
            .filter("place >= reach - copies AND place < reach")
        )
        return dict(matches.select("position", "value").collect())
