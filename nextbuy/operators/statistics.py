"""Descriptive statistics for a single column. Results are exact at any scale unless the name says otherwise."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)

from nextbuy.operators.joins import lookup_join
from nextbuy.operators.ordering import SortedValues
from nextbuy.scratch import literal_table


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def strictly_between(column: str, bounds: tuple[float, float]) -> Column:
    """Return true for values within ``bounds``, excluding both endpoints."""
    return (col(column) > bounds[0]) & (col(column) < bounds[1])


def value_shares(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the count ``n`` and ``share`` of each non-null value within each ``by`` group."""
    count_expr = count("*") if weight is None else F.sum(weight)
    counts = df.dropna(subset=column).groupBy(*by, column).agg(count_expr.alias("n"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    counts = (
        lookup_join(counts, totals, by)
        if by
        else counts.withColumn("total", totals.scalar())
    )
    return counts.select(*by, column, "n", share("n", "total").alias("share"))


def quantiles(
    df: DataFrame, column: str, levels: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles by linear interpolation at position ``level * (n - 1)``; None if there are no values.

    Spark's exact ``percentile`` holds every distinct value in a single task, so this uses a distributed sort instead.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, got {list(levels)}."
        )
    values = SortedValues(df, column)
    if not values.count:
        return [None] * len(levels)
    positions = [Fraction(str(level)) * (values.count - 1) for level in levels]
    values_by_index = values.at(
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(position: Fraction) -> float:
        low = values_by_index[math.floor(position)]
        high = values_by_index[math.ceil(position)]
        return low + (high - low) * float(position % 1)

    return [interpolate(position) for position in positions]


def bounded_mean(column: str, bounds: tuple[float, float]) -> list[Column]:
    """Return aggregate expressions for the count and mean of the values strictly within ``bounds``."""
    bounded_value = when(strictly_between(column, bounds), col(column))
    return [
        count(bounded_value).alias("bounded_n"),
        avg(bounded_value).alias("bounded_mean"),
    ]


def describe_column(
    df: DataFrame, column: str, percents: Sequence[int], also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, exact percentiles, max and the ``also`` aggregates.

    Reads ``df`` twice.
    """
    percentiles = quantiles(df, column, [percent / 100 for percent in percents])
    return df.agg(
        count(column).alias("n"),
        avg(column).alias(f"mean_{column}"),
        stddev_samp(column).alias(f"std_{column}"),
        F.min(column).alias(f"min_{column}"),
        *[
            lit(value).cast("double").alias(f"p{percent}")
            for percent, value in zip(percents, percentiles)
        ],
        F.max(column).alias(f"max_{column}"),
        *also,
    )


def approx_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate percentiles in one pass with a mergeable sketch. Each is off by at most ``rank_error * n`` ranks."""
    levels = [percent / 100 for percent in percents]
    estimates = percentile_approx(column, levels, math.ceil(1 / rank_error))
    sketch = df.agg(count(column).alias("n"), estimates.alias("estimates"))
    exploded = sketch.select(
        "*", posexplode(lit(list(percents))).alias("index", "percent")
    )
    return exploded.select("percent", "n", get("estimates", "index").alias(column))


def bin_counts(
    df: DataFrame, value: Column, edges: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Count values per bin and ``by`` group, keeping empty bins.

    Bins are numbered from 1 and include their lower edge; the last also includes its upper edge. Out-of-range values
    are ignored.
    """
    num_bins = len(edges) - 1
    bins_sql = ", ".join(
        f"struct({number} AS bin, {low!r}D AS lower_edge, {high!r}D AS upper_edge,"
        f" count_if(value >= {low!r}D AND value {'<=' if number == num_bins else '<'} {high!r}D) AS n)"
        for number, (low, high) in enumerate(zip(edges, edges[1:]), start=1)
    )
    counts = (
        df.select(*by, value.alias("value"))
        .groupBy(*by)
        .agg(expr(f"array({bins_sql})").alias("bins"))
    )
    return counts.select(*by, inline("bins"))


def histogram(df: DataFrame, column: str, num_bins: int = 10) -> DataFrame:
    """Count values in equal-width bins from min to max; empty if there are no values. Reads ``df`` twice."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return literal_table(
            df.sparkSession, [], "bin int, lower_edge double, upper_edge double, n long"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + (high - low) * index / num_bins for index in range(num_bins)] + [
        high
    ]
    return bin_counts(df, col(column), edges)
