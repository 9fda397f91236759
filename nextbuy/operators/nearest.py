"""Top-k search by dot product, for both latent factor vectors and text embeddings.

Scores are computed as matrix products inside tasks, and only each query's top-k items are materialized as rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    pmod,
    rint,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextbuy.kernels.arrays import (
    from_matrix,
    coalesce_batches,
    groups,
    stored_rows,
    to_matrix,
)
from nextbuy.kernels.best_matches import find_top_k_matches, build_item_block
from nextbuy.kernels.tiles import (
    build_item_tiles,
    find_nearest_centroids,
    search_tiles,
    fit_sample_centroids,
)
from nextbuy.operators.blocks import map_groups
from nextbuy.operators.ordering import top_k
from nextbuy.scratch import cleanup_shuffle_files, new_scoped_path, spool
from nextbuy.settings import LIST_LENGTH, get_broadcast_bytes, get_task_bytes
from nextbuy.sources.files import qualify_path

_BYTES_PER_KEY = 32
_ITEMS_PER_TILE = 2048
_TILES_PER_BATCH = 8
# Range partitions are only roughly equal in size, so target this fraction of a task's query capacity.
_FILL_FACTOR = 0.8
_TILE_SCHEMA = (
    "_shelf long, _group string, _cell long, axis binary, cosines binary, longest double, ids binary, vectors binary,"
    " dtype string"
)
# Readers load a whole row group into memory, and by default the writer only checks its size after 100 tiles.
_TILE_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": _TILES_PER_BATCH,
    "parquet.page.size.row.check.max": _TILES_PER_BATCH,
    "parquet.enable.dictionary": False,
    "compression": "none",
}

# Cells only affect the scan order of an exact search, so centroids are fitted on a sample capped at about this size.
_MAX_SAMPLE_SIZE = 65_536
_SAMPLES_PER_CELL = 32
_ITEMS_PER_CELL = 256


def merge_matches(
    matches: DataFrame, keys: Sequence[str], k: int, decimals: int | None = None
) -> DataFrame:
    """Merge each query's matches from disjoint item sets into its overall top ``k``."""
    score = col("score") if decimals is None else rint(col("score") * 10.0**decimals)
    return top_k(matches, keys, [score.desc(), "item_id"], k)


def _match_schema(queries: DataFrame) -> StructType:
    passthrough_fields = [field for field in queries.schema if field.name != "vector"]
    return StructType(
        [
            *passthrough_fields,
            *StructType.fromDDL("rank int, item_id long, score double"),
        ]
    )


def _with_group_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumn("_group", to_json(struct(*by)) if by else lit(""))


def _estimate_item_size(items: DataFrame) -> tuple[int, int]:
    """Return the item count and the estimated bytes per item."""
    count, dim = items.agg(F.count("*"), F.max(size("vector"))).first()
    return count, _BYTES_PER_KEY + 8 * (dim or 0)


class ShardedTileStore:
    """Write-once tile storage for items with an ``item_id``, a ``vector`` and a ``_cell``.

    All tiles of a ``by`` group are stored in one shard (a ``_shelf`` partition), and each task streams the tiles of
    its queries' groups. No vector is shuffled more than once, and task memory is bounded for any group or cell size.

    ``items`` must be deterministic: it is read twice, plus once more unless ``size_estimate`` (the result of
    ``_estimate_item_size``) is given.
    """

    def __init__(
        self,
        items: DataFrame,
        by: Sequence[str],
        k: int,
        decimals: int | None,
        size_estimate: tuple[int, int] | None = None,
    ):
        spark = items.sparkSession
        self._by = list(by)
        self._k = k
        self._decimals = decimals
        count, self._row_bytes = size_estimate or _estimate_item_size(items)
        block_rows = max(1, get_task_bytes(spark) // self._row_bytes)
        self._count = max(1, math.ceil(count / block_rows))
        self._folder = new_scoped_path(spark)
        keys = ["_shelf", "_group", "_cell"]

        def build_tiles(key: tuple, table: pa.Table) -> pa.Table:
            tiles = build_item_tiles(table, k, min(block_rows, _ITEMS_PER_TILE))
            return pa.Table.from_pylist([dict(zip(keys, key)) | tile for tile in tiles])

        sharded = self._with_shelf(items).select(
            *keys, col("item_id").cast("long"), "vector"
        )
        ranges = sharded.repartitionByRange(
            max(self._count, spark.sparkContext.defaultParallelism), *keys, "item_id"
        )
        tiles = map_groups(
            ranges.sortWithinPartitions(*keys), keys, build_tiles, _TILE_SCHEMA
        )
        tiles.write.options(**_TILE_WRITE_OPTIONS).partitionBy("_shelf").parquet(
            self._folder
        )

    def _with_shelf(self, df: DataFrame) -> DataFrame:
        return _with_group_key(df, self._by).withColumn(
            "_shelf", pmod(xxhash64("_group"), self._count)
        )

    def search(self, queries: DataFrame, exhaustive: bool) -> DataFrame:
        """Return each query's top matches within its ``_cells``, or within its whole group if ``exhaustive``."""
        spark = queries.sparkSession
        k = self._k
        decimals = self._decimals
        base_path = qualify_path(spark, self._folder)
        max_bytes = get_task_bytes(spark) // 4

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, max_bytes):
                for (shard,), table in groups(block, ["_shelf"]):
                    path = f"{base_path}/_shelf={shard}"
                    group_filter = {"_group": table["_group"].unique()}
                    cell_filter = {
                        "_cell": table["_cells"].combine_chunks().flatten().unique()
                    }
                    read_tiles = partial(stored_rows, path, group_filter)
                    read_probed = partial(stored_rows, path, group_filter | cell_filter)
                    for matches in search_tiles(
                        table.drop_columns("_shelf"),
                        read_tiles,
                        k,
                        decimals,
                        exhaustive,
                        read_probed,
                    ):
                        yield from matches.to_batches()

        # Every query block, however small, costs a scan of its shard, so size tasks to fill one block.
        spooled = spool(queries)
        cores = spark.sparkContext.defaultParallelism
        num_tasks = cores * max(
            1,
            math.ceil(
                spooled.count()
                * self._row_bytes
                / (_FILL_FACTOR * max(1, max_bytes) * cores)
            ),
        )
        # Range partitioning co-locates similar queries, while the salt spreads a large cell's queries across tasks.
        salt = xxhash64(
            *[name for name in queries.columns if name not in ("vector", "_cells")]
        )
        partition_keys = ["_shelf", "_group", get("_cells", 0), salt]
        partitioned = self._with_shelf(spooled).repartitionByRange(
            num_tasks, *partition_keys
        )
        return partitioned.mapInArrow(
            search_partition, _match_schema(queries.drop("_cells"))
        )


def _fit_centroids(items: DataFrame, num_items: int) -> dict[str, np.ndarray]:
    """Fit cell centroids for each ``_group`` that is large enough to split into multiple cells."""
    stride = math.ceil(num_items / _MAX_SAMPLE_SIZE) or 1
    sample = items.filter(pmod(xxhash64("item_id", "_group"), stride) == 0).select(
        "_group", "item_id", "vector"
    )
    samples_per_cell = max(_SAMPLES_PER_CELL, _ITEMS_PER_CELL // stride)
    return {
        group: fit_sample_centroids(
            to_matrix(table["vector"]), len(table) // samples_per_cell
        )
        for (group,), table in groups(sample.toArrow().sort_by("item_id"), ["_group"])
        if len(table) >= 2 * samples_per_cell
    }


class VectorIndex:
    """A reusable index for exact top-k search over items with an ``item_id`` and a ``vector``.

    A query is only compared with items that match on the ``by`` columns. Results are ordered by score, rounded to
    ``decimals`` if given, and then by id. Items within the broadcast limit are broadcast to the query partitions.
    Otherwise they are clustered into cells and written to a ``ShardedTileStore``. A query scans its nearest cell
    first, then prunes tiles that provably contain no better match. Vectors with no cluster structure still cost one
    dot product per query-item pair.

    ``items`` is read more than once, so it should be stored or staged.
    """

    def __init__(
        self,
        items: DataFrame,
        by: Sequence[str] = (),
        k: int = LIST_LENGTH,
        decimals: int | None = None,
    ):
        spark = items.sparkSession
        self._by = list(by)
        self._k = k
        self._decimals = decimals
        items = items.select(*by, col("item_id").cast("long"), "vector")
        count, row_bytes = _estimate_item_size(items)
        self._shared = None
        if count * row_bytes <= get_broadcast_bytes(spark):
            blocks = {
                key: build_item_block(table, k)
                for key, table in groups(items.toArrow(), by)
            }
            self._shared = spark.sparkContext.broadcast(blocks)
        else:
            self._centres = spark.sparkContext.broadcast(
                _fit_centroids(_with_group_key(items, by), count)
            )
            clustered = (
                self._with_nearest_cell(items)
                .withColumn("_cell", get("_cells", 0))
                .drop("_cells")
            )
            self._shelves = ShardedTileStore(
                clustered, by, k, decimals, (count, row_bytes)
            )
            cleanup_shuffle_files(spark, wait=1.5)

    def _with_nearest_cell(self, df: DataFrame) -> DataFrame:
        centroids = self._centres

        def assign_cells(key: tuple, table: pa.Table) -> pa.Table:
            cells = find_nearest_centroids(
                to_matrix(table["vector"]), centroids.value.get(key[0])
            )
            return table.drop_columns("_group").append_column(
                "_cells", from_matrix(cells[:, None])
            )

        schema = StructType([*df.schema, *StructType.fromDDL("_cells array<long>")])
        return map_groups(
            _with_group_key(df, self._by), ["_group"], assign_cells, schema
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Replace each query's ``vector`` with its top matches, as rows of ``rank``, ``item_id`` and ``score``.

        All other columns are passed through, and together they must uniquely identify the query.
        """
        if self._shared is None:
            return self._shelves.search(
                self._with_nearest_cell(queries), exhaustive=True
            )
        return self._search_broadcast(queries)

    def _search_broadcast(self, queries: DataFrame) -> DataFrame:
        blocks = self._shared
        k = self._k
        decimals = self._decimals

        def search_group(key: tuple, table: pa.Table) -> pa.Table | None:
            return (
                find_top_k_matches(table, blocks.value[key], k, decimals)
                if key in blocks.value
                else None
            )

        return map_groups(queries, self._by, search_group, _match_schema(queries))


def topk_inner_product(
    queries: DataFrame,
    items: DataFrame,
    by: Sequence[str] = (),
    k: int = LIST_LENGTH,
    decimals: int | None = None,
) -> DataFrame:
    """Return the exact top ``k`` items for each query. See ``VectorIndex``."""
    return VectorIndex(items, by, k, decimals).search(queries)
