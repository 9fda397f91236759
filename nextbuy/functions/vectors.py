"""Arithmetic on vectors held as array columns, carried out in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product of two vectors of equal length."""
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda s, x: s + x,
    )


def l2_norm(vector: Column | str) -> Column:
    """The Euclidean length of a vector."""
    return sqrt(dot(vector, vector))


def divide(vector: Column | str, divisor: Column) -> Column:
    """A vector divided by a number. Dividing by zero gives the zero vector."""
    return transform(vector, lambda x: when(divisor != 0, x / divisor).otherwise(0.0))


def l2_normalize(vector: Column | str) -> Column:
    """A vector scaled to length 1; the zero vector stays zero."""
    # Scaling in the aggregate's last step computes the length once, not once per element.
    return aggregate(
        vector,
        lit(0.0),
        lambda s, x: s + x.cast("double") * x,
        lambda s: divide(vector, sqrt(s)),
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """The cosine of two vectors, from -1 to 1; 0 if either is zero."""
    cosine = coalesce(
        try_divide(dot(left, right), l2_norm(left) * l2_norm(right)), lit(0.0)
    )
    return greatest(lit(-1.0), least(lit(1.0), cosine))


def is_nonzero(vector: Column | str) -> Column:
    """True if any element differs from zero."""
    return exists(vector, lambda x: x != 0)


def vector_sum(vector: str, width: int, weight: str | None = None) -> Column:
    """Aggregate: the element-wise sum of a column of vectors, optionally weighted; zeros without any vector.

    Each element is a plain ``sum``, so the vectors of a group are combined before the shuffle.
    """
    factor = f" * `{weight}`" if weight else ""
    sums = ", ".join(
        f"coalesce(sum(`{vector}`[{index}]{factor}), 0D)" for index in range(width)
    )
    return expr(f"array({sums})")
