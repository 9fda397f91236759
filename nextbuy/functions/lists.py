"""Column expressions for building, padding and scoring short ranked lists stored as arrays."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, concat, expr, lit, size, try_element_at

from nextbuy.settings import LIST_LENGTH


def collect_by_rank(value_col: str, k: int = LIST_LENGTH) -> Column:
    """Aggregate a column into an array of its values at ranks 1 to ``k``, with null for missing ranks."""
    rank_exprs = ", ".join(
        f"max(if(rank = {rank}, `{value_col}`, NULL))" for rank in range(1, k + 1)
    )
    return expr(f"array({rank_exprs})")


def _pad(items: Column, fill_value: Column, k: int) -> Column:
    return concat(items, array_repeat(fill_value, k - size(items)))


def pad_with_last(items: Column, k: int = LIST_LENGTH) -> Column:
    """Pad an array to length ``k`` by repeating its last element. An empty array yields ``k`` nulls."""
    return _pad(items, try_element_at(items, lit(-1)), k)


def pad_with_first(items: Column, k: int = LIST_LENGTH) -> Column:
    """Pad an array to length ``k`` by repeating its first element. An empty array yields ``k`` nulls."""
    return _pad(items, try_element_at(items, lit(1)), k)


def list_ndcg(relevances: str, k: int = LIST_LENGTH) -> Column:
    """Compute the NDCG of an array of ``k`` relevance scores.

    The ideal DCG comes from sorting the same array, so a single weak match at rank 1 scores 1. All zeros score 0.
    """
    discounts = ", ".join(f"{math.log2(rank + 1)!r}D" for rank in range(1, k + 1))

    def dcg_sql(values: str) -> str:
        return f"aggregate(zip_with({values}, array({discounts}), (r, d) -> r / d), 0D, (s, x) -> s + x)"

    return expr(
        f"coalesce(try_divide({dcg_sql(relevances)}, {dcg_sql(f'sort_array({relevances}, false)')}), 0D)"
    )
