"""Approximate top-k inner product search with an inverted file (IVF) index, for catalogs too large for brute force.

Each language's ``n`` items are clustered into about ``sqrt(n)`` cells, and a query probes only the cells with the
nearest centroids. The number of cells to probe (nprobe) depends on the data, so it is calibrated per language. A
single task probes all cells for a query, which avoids shuffling its vector and matches once per cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    greatest,
    size,
    sqrt,
    xxhash64,
)

from nextbuy.functions.vectors import is_nonzero, l2_normalize, vector_sum
from nextbuy.operators.joins import lookup_join, filter_sessions
from nextbuy.operators.nearest import ShardedTileStore, VectorIndex, topk_inner_product
from nextbuy.operators.ordering import top_k
from nextbuy.scratch import spool, stage
from nextbuy.settings import LIST_LENGTH

_KMEANS_ITERATIONS = 2
_INITIAL_NPROBE = 16
_ITEM_KEYS = ["lang", "item_id"]

# Smaller samples give unreliable recall estimates, so languages with few queries use all of them.
_MIN_RECALL_TRIALS = 400


def _hash_to_uniform(key_col: str) -> Column:
    """Hash a column to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(key_col) / 2.0**64 + 0.5


def _assign_cells(items: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each item to the ``cell`` with the nearest centroid, keeping the item's vector."""
    query_vectors = items.selectExpr(
        "item_id AS owner", "lang", "vector", "vector AS own_vector"
    )
    matches = topk_inner_product(
        query_vectors, centroids.withColumnRenamed("cell", "item_id"), ["lang"], 1
    )
    return matches.selectExpr(
        "owner AS item_id", "lang", "own_vector AS vector", "item_id AS cell"
    )


def _find_nearest_cells(
    queries: DataFrame, centroids: DataFrame, nprobe: int
) -> DataFrame:
    """Return each query's ``nprobe`` nearest cells, ranked by ``nearness``, without the query vector."""
    query_vectors = queries.select("seq", "lang", "vector")
    matches = topk_inner_product(
        query_vectors, centroids.withColumnRenamed("cell", "item_id"), ["lang"], nprobe
    )
    return matches.selectExpr("seq", "lang", "item_id AS cell", "rank AS nearness")


def fit_cell_centroids(items: DataFrame) -> DataFrame:
    """Run spherical k-means on all staged items and return each centroid's ``lang``, ``cell`` and ``vector``."""
    items = items.filter(is_nonzero("vector"))
    (dim,) = items.select(size("vector")).first() or (1,)
    items_with_counts = lookup_join(items, spool(items.groupBy("lang").count()), "lang")
    centroids = stage(
        items_with_counts.filter(
            _hash_to_uniform("item_id") * sqrt("count") < 1
        ).selectExpr("lang", "item_id AS cell", "vector")
    )
    for _ in range(_KMEANS_ITERATIONS):
        clusters = _assign_cells(items, centroids).groupBy("lang", "cell")
        vector_sums = clusters.agg(vector_sum("vector", dim).alias("vector"))
        centroids = stage(vector_sums.withColumn("vector", l2_normalize("vector")))
    return centroids


class CellIndex:
    """IVF index for approximate per-language search over items with an ``item_id``, ``lang`` and ``vector``."""

    def __init__(
        self,
        items: DataFrame,
        recall: float,
        k: int = LIST_LENGTH,
        decimals: int | None = None,
    ):
        if not 0 < recall <= 1:
            raise ValueError(f"The recall must be above 0 and at most 1, not {recall}.")
        self._recall, self._k = recall, k
        # Ties break by ascending id, so duplicate vectors beyond the first k are never returned and only bloat a cell.
        items = stage(
            top_k(
                items.select("item_id", "lang", "vector"),
                ["lang", "vector"],
                ["item_id"],
                k,
            )
        )
        self.centres = fit_cell_centroids(items)
        self._placed = stage(_assign_cells(items, self.centres))
        self._by_cell = ShardedTileStore(
            self._placed.withColumnRenamed("cell", "_cell"), ["lang"], k, decimals
        )
        self.exact = VectorIndex(items, ["lang"], k, decimals)

    def calibrate(self, queries: DataFrame) -> DataFrame:
        """Return each language's total ``cells`` and the nprobe (``cells_visited``) needed for the target recall.

        Ground truth comes from an exact search on about ``1 / cells`` of the queries. The sample therefore scales
        with the query count and costs as much as probing one extra cell per query. Cells are ranked only as deep as
        the target recall requires.
        """
        cell_counts = self.centres.groupBy("lang").agg(count("*").alias("cells"))
        sample_rates = cell_counts.join(queries.groupBy("lang").count(), "lang").select(
            "lang",
            "cells",
            greatest(1 / col("cells"), _MIN_RECALL_TRIALS / col("count")).alias("rate"),
        )
        sample = stage(
            lookup_join(queries, spool(sample_rates), "lang", "inner")
            .filter(_hash_to_uniform("seq") < col("rate"))
            .drop("rate")
        )
        exact_matches = stage(
            lookup_join(
                self.exact.search(sample),
                self._placed.select("lang", "item_id", "cell"),
                _ITEM_KEYS,
                "inner",
            )
        )

        lang_window = Window.partitionBy("lang")
        cumulative_recall = F.sum("count").over(
            lang_window.orderBy(asc_nulls_last("nearness"))
        ) / F.sum("count").over(lang_window)
        nprobe = _INITIAL_NPROBE
        while True:
            ranked = exact_matches.join(
                _find_nearest_cells(sample, self.centres, nprobe),
                ["seq", "lang", "cell"],
                "left",
            )
            recall_curve = (
                ranked.groupBy("lang", "cells", "nearness")
                .count()
                .withColumn("reached", cumulative_recall)
            )
            meeting_target = recall_curve.filter(
                col("reached") >= self._recall
            ).groupBy("lang", "cells")
            probe_plan = spool(
                meeting_target.agg(F.min("nearness").alias("cells_visited"))
            )
            if probe_plan.filter("cells_visited IS NULL").isEmpty():
                return probe_plan
            nprobe *= 4

    def search(
        self, queries: DataFrame, probe_plan: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items in each query's nearest cells, with exact scores.

        ``queries`` needs ``seq``, ``lang`` and ``vector`` columns. ``probe_plan`` is the output of ``calibrate``,
        computed from these queries by default. Queries whose cells contain fewer than ``k`` items fall back to exact
        search, so the approximation never shortens a result list.
        """
        queries = stage(queries)
        probe_plan = self.calibrate(queries) if probe_plan is None else probe_plan
        (max_nprobe,) = probe_plan.agg(F.max("cells_visited")).first()
        nearest_cells = lookup_join(
            _find_nearest_cells(queries, self.centres, max_nprobe or 1),
            probe_plan,
            "lang",
            "inner",
        )
        probed_cells = nearest_cells.filter("nearness <= cells_visited").groupBy(
            "seq", "lang"
        )
        routed_queries = lookup_join(
            queries,
            probed_cells.agg(collect_list("cell").alias("_cells")),
            ["seq", "lang"],
            "inner",
        )
        results = spool(
            self._by_cell.search(
                routed_queries.select("seq", "lang", "vector", "_cells"),
                exhaustive=False,
            )
        )
        fallback_queries = stage(
            filter_sessions(
                queries, results.filter(col("rank") == self._k), exclude=True
            )
        )
        if fallback_queries.isEmpty():
            return results
        return filter_sessions(results, fallback_queries, exclude=True).unionByName(
            self.exact.search(fallback_queries)
        )


def build_item_index(
    items: DataFrame,
    k: int = LIST_LENGTH,
    decimals: int | None = None,
    recall: float | None = None,
) -> VectorIndex | CellIndex:
    """Build a per-language index of stored or staged items: approximate if ``recall`` is given, otherwise exact."""
    return (
        VectorIndex(items, ["lang"], k, decimals)
        if recall is None
        else CellIndex(items, recall, k, decimals)
    )
