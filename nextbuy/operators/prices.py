"""Comparisons between the prices that shoppers view and the price they pay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from nextbuy.functions.events import is_view
from nextbuy.operators.joins import lookup_join
from nextbuy.operators.sessions import purchase_labels
from nextbuy.operators.statistics import bounded_mean, describe_column, share

# Sessions whose price delta, in percent, falls outside these bounds are treated as outliers.
DELTA_BOUNDS = (-50.17, 1555.93)

# Differences below this tolerance are floating-point summation error, not real price differences.
PRICE_EPSILON = 1e-6


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < PRICE_EPSILON, 0.0).otherwise(value)


def session_price_profile(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the viewed price mean and standard deviation, purchase price and delta per session with a purchase.

    A missing purchase price falls back to the price of the last priced view. ``delta`` is the percentage by which
    the mean viewed price exceeds the purchase price, or null if the purchase price is 0.
    """
    prices = catalog.select("item_id", "price").dropna(subset="price")
    view_stats = (
        lookup_join(events.filter(is_view()), prices, "item_id", "inner")
        .groupBy("seq")
        .agg(
            avg("price").alias("view_mean"),
            _snap_to_zero(stddev_samp("price")).alias("view_std"),
            max_by("price", "pos").alias("last_price"),
        )
    )
    purchases = lookup_join(
        purchase_labels(events), prices.toDF("item_bought", "price"), "item_bought"
    )
    buy_price = coalesce("price", "last_price")
    delta = _snap_to_zero(try_divide(100 * (col("view_mean") - buy_price), buy_price))
    sessions = purchases.join(view_stats, "seq", "left")
    return sessions.select(
        "seq",
        "view_mean",
        "view_std",
        buy_price.alias("buy_price"),
        delta.alias("delta"),
    )


def price_delta_summary(
    profile: DataFrame, bounds: tuple[float, float] = DELTA_BOUNDS
) -> DataFrame:
    """Summarize the price deltas in one row, with and without outliers. Reads ``profile`` twice."""
    return describe_column(
        profile, "delta", [10, 50, 90, 95], also=bounded_mean("delta", bounds)
    )


def price_comparison_shares(
    profile: DataFrame, factors: Sequence[float] = (0.5, 1, 2)
) -> DataFrame:
    """Return, per factor, the share of sessions whose mean viewed price exceeds that multiple of the price paid."""

    def count_sessions(factor: float) -> Column:
        sessions_above = count_if(
            col("view_mean") - factor * col("buy_price") > PRICE_EPSILON
        )
        sessions = count("*").alias("sessions")
        return struct(
            lit(float(factor)).alias("factor"),
            sessions,
            sessions_above.alias("sessions_above"),
        )

    counts = profile.agg(array(*map(count_sessions, factors)).alias("tallies")).select(
        inline("tallies")
    )
    return counts.withColumn("share", share("sessions_above", "sessions"))


def upsell_ratio(profile: DataFrame) -> DataFrame:
    """Summarize the ratio of price paid to mean viewed price, where it is at least 1. Reads ``profile`` twice."""
    upsells = profile.filter(col("view_mean") - col("buy_price") <= PRICE_EPSILON)
    return describe_column(
        upsells.select(try_divide("buy_price", "view_mean").alias("ratio")),
        "ratio",
        [50, 90],
    )
