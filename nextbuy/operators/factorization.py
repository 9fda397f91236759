"""Implicit-feedback matrix factorization by alternating least squares.

One model is fitted per ``lang``, and all models are trained in the same Spark jobs. Each step solves every row of one
side, sessions or items, against the fixed vectors of the other side. Folding in new sessions is one such step.

Each side's adjacency lists are partitioned into blocks once and never reshuffled. Each step materializes its vectors,
unless they are item vectors small enough to broadcast. With few blocks, each needs a large fraction of those vectors
and reads them directly from their files. Otherwise they are shuffled to the blocks that need them, in waves (batches
of blocks), so that only part of the shuffle is on disk at a time. A step's vectors and shuffle files are deleted after
use, so disk usage doesn't grow with the number of iterations.

MLlib's ALS is not used because it can't fold in, warm-start from given vectors or report its loss, supports only
32-bit ids, and sends all sessions of a popular item to a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, closing, nullcontext
from dataclasses import dataclass
from functools import cached_property
from threading import BoundedSemaphore
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.kernels.arrays import (
    from_matrix,
    groups,
    unpack_block_payloads,
    pack_block_payloads,
    flatten_list_column,
    unpack_sorted_vectors,
    load_vectors,
    to_matrix,
    unpack_vectors,
)
from nextbuy.kernels.least_squares import (
    sum_gram_matrices,
    gram,
    compute_slice_sums,
    solve_rows,
    solve_from_sums,
    with_vectors,
)
from nextbuy.operators.blocks import (
    partition_by_block,
    map_blocks,
    map_groups,
    cogroup_blocks,
)
from nextbuy.operators.joins import lookup_join, union_all
from nextbuy.scratch import cleanup_shuffle_files, spool, stage, temporary_spool
from nextbuy.session import run_concurrently
from nextbuy.settings import ALL_LANGUAGES, get_broadcast_bytes, get_task_bytes
from nextbuy.sources.files import get_arrow_dir_uris

_MIN_PAIRS_PER_TASK = 2_000
_MAX_COLLECTED_GRAMS = 64
_DTYPES = {"float": np.dtype(np.float32), "double": np.dtype(np.float64)}
_SOLUTION_SCHEMA = "lang string, id long, needed_by array<int>, n_pairs long, loss double, vector binary, gram binary"
_BLOCK_PAYLOAD_SCHEMA = "block int, ids binary, vectors binary, lang string"
_SOLUTION_OR_SUMS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "id": pa.int64(),
        "needed_by": pa.list_(pa.int32()),
        "n_pairs": pa.int64(),
        "loss": pa.float64(),
        "vector": pa.binary(),
        "gram": pa.binary(),
        "scale": pa.float64(),
        "sums": pa.list_(pa.float64()),
    }
)

# A vector is sent once to each block that needs it, so larger blocks shuffle less.
_SLICES_PER_BLOCK = 4
# Cost model: shuffling a vector costs this many reads of it, and opening a file costs as much as reading these bytes.
_READS_PER_SHUFFLE = 8
_FILE_OPEN_COST_BYTES = 1 << 20
# Maximum size of the vectors a block may scan to load the ones it needs, in multiples of ``get_task_bytes``.
_READ_BLOCKS = 16
# Every wave rereads the fixed vectors and waits for its slowest task, so use few waves that keep every core busy.
_MAX_WAVES = 6
_MIN_BLOCKS_PER_CORE = 2
# Size of stale shuffle files that triggers a cleanup, in multiples of ``get_task_bytes``.
_STALE_BLOCKS = 8
# Maximum total size of a fit's broadcasts, in multiples of ``get_broadcast_bytes``.
_MAX_BROADCASTS_PER_FIT = 2
# Two large fits saturate a cluster. Running more concurrently would only increase disk usage.
_LARGE_FIT_SEMAPHORE = BoundedSemaphore(2)

# Takes a language, a batch of its rows, and sorted ids and vectors covering at least those rows' partners.
RowKernel = Callable[[str, pa.Table, np.ndarray, np.ndarray], pa.Table]
# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Confidence is ``alpha`` times a pair's weight; ``regularization`` is uniform per vector."""

    factors: int = 100
    regularization: float = 0.1
    iterations: int = 20
    alpha: float = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.factors, self.regularization, self.iterations, self.alpha) <= 0:
            raise ValueError(
                f"Factors, regularization, iterations and alpha must be positive: {self}."
            )


def _sum_arrays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the large ``sums`` arrays element-wise per key, without sending all arrays of a key to one task."""
    element_sums_df = (
        df.select(*keys, posexplode("sums"))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("col"))
    )
    return element_sums_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("pos", "col")))["col"].alias("sums")
    )


def _element_type(vectors: DataFrame) -> str:
    return vectors.schema["vector"].dataType.elementType.simpleString()


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Serialize the ``vector`` array column to the binary format used between steps; see ``with_vectors``."""

    def pack_batch(_key: tuple, batch: pa.Table) -> pa.Table:
        return with_vectors(batch.drop_columns("vector"), to_matrix(batch["vector"]))

    schema = f"{vectors.drop('vector').schema.toNullable().toDDL()}, vector binary, gram binary"
    return map_groups(vectors, ["lang"], pack_batch, schema)


class _BlockPartitioner:
    """Partitions the rows of one side into blocks, each with about as many pairs as a task should hold.

    Each language gets a contiguous block range proportional to its pair count, so its vectors are sent only there.
    A row with too many partners, such as a promoted item, is split into slices across different blocks.
    """

    def __init__(self, pairs_df: DataFrame, row: str, partner: str, num_factors: int):
        spark = pairs_df.sparkSession
        self.row, self.partner = row, partner
        max_slice_pairs = max(1, get_task_bytes(spark) // (8 * num_factors))
        degrees_df = pairs_df.groupBy("lang", row).count()
        lang_stats = (
            degrees_df.groupBy("lang")
            .agg(count("*"), F.sum("count"), F.max("count"))
            .collect()
        )
        self.rows = 0
        self.pairs = 0
        max_degree = 0
        self._stretches = []
        for lang, num_rows, num_pairs, lang_max_degree in sorted(lang_stats, key=repr):
            self._stretches.append((lang, self.pairs, num_pairs))
            self.rows, self.pairs, max_degree = (
                self.rows + num_rows,
                self.pairs + num_pairs,
                max(max_degree, lang_max_degree),
            )
        self.sizes = {lang: num_rows for lang, num_rows, _, _ in lang_stats}
        cores = spark.sparkContext.defaultParallelism
        min_blocks = math.ceil(self.pairs / (_SLICES_PER_BLOCK * max_slice_pairs))
        busy_cores = min(cores, self.pairs // _MIN_PAIRS_PER_TASK)
        blocks_per_core = math.ceil(min_blocks / cores)
        self.count = (
            cores * blocks_per_core
            if blocks_per_core > 1
            else max(1, busy_cores, min_blocks)
        )
        wave_size = cores * max(
            _MIN_BLOCKS_PER_CORE, math.ceil(blocks_per_core / _MAX_WAVES)
        )
        self.waves = [
            range(first, min(first + wave_size, self.count))
            for first in range(0, self.count, wave_size)
        ]
        self.has_slices = max_degree > max_slice_pairs
        if self.has_slices:
            num_slices = ceil(col("count") / max_slice_pairs).alias("slices")
            self._long_rows = spool(
                degrees_df.select("lang", row, num_slices).where("slices > 1")
            )

    def per_language(self) -> dict[str, int]:
        """Return the approximate number of blocks per language."""
        return {
            lang: math.ceil(self.count * num_pairs / self.pairs)
            for lang, _, num_pairs in self._stretches
        }

    def _first_block(self) -> Column:
        """Return the block of a row, or of its first slice, by hashing its id into its language's block range."""
        position = when(lit(False), 0)
        for lang, offset, num_pairs in self._stretches:
            position = position.when(
                col("lang").eqNullSafe(lang),
                offset + pmod(xxhash64(self.row), num_pairs),
            )
        return floor(position.otherwise(0) * self.count / max(1, self.pairs))

    def place(self, pairs_df: DataFrame, block_col: str) -> DataFrame:
        """Add each pair's block id as ``block_col``, and a ``sliced`` flag for rows that are split into slices."""
        if self.has_slices:
            pairs_df = lookup_join(pairs_df, self._long_rows, ["lang", self.row])
        num_slices = coalesce("slices", lit(1)) if self.has_slices else lit(1)
        block = self._first_block() + pmod(xxhash64(self.partner, self.row), num_slices)
        return pairs_df.withColumns(
            {block_col: (block % self.count).cast("int"), "sliced": num_slices > 1}
        ).drop("slices")


class FixedVectors(Protocol):
    """The vectors of the side that is held fixed, with their Gram matrix per language."""

    element_type: str
    grams: dict[str, np.ndarray]

    def apply(
        self,
        df: DataFrame,
        partitioner: _BlockPartitioner,
        kernel: RowKernel,
        schema: str,
    ) -> list[DataFrame]:
        """Run a kernel over the other side's rows, partitioned by ``partitioner``, passing it their partners' vectors.

        Returns one DataFrame per wave. The waves should be computed sequentially.
        """

    def release(self) -> None:
        """Release the vectors' resources. Results of ``apply`` must be materialized first."""


class _BroadcastVectors:
    """Item vectors small enough to broadcast to every executor. Solving against them needs no shuffle."""

    def __init__(self, vectors: DataFrame, element_type: str):
        self.element_type = element_type
        collected = vectors.select("lang", "id", "vector").toArrow()
        by_lang = {
            lang: unpack_sorted_vectors(rows, _DTYPES[element_type])
            for (lang,), rows in groups(collected, ["lang"])
        }
        self.grams = {lang: gram(matrix) for lang, (_, matrix) in by_lang.items()}
        self._shared = vectors.sparkSession.sparkContext.broadcast(by_lang)

    def apply(
        self,
        df: DataFrame,
        partitioner: _BlockPartitioner,
        kernel: RowKernel,
        schema: str,
    ) -> list[DataFrame]:
        broadcast_vectors = self._shared

        def run_kernel(key: tuple, batch: pa.Table) -> pa.Table:
            return kernel(key[0], batch, *broadcast_vectors.value[key[0]])

        return [map_groups(df, ["lang"], run_kernel, schema)]

    def release(self) -> None:
        self._shared.destroy()


class _StoredVectors:
    """Spooled vectors of any total size. Each block loads only its partners' vectors.

    ``sizes`` is the vector count per language, and ``parts`` is the number of batches they were computed in. Shuffled
    vectors are packed into per-block payloads, because Spark's per-row overhead exceeds the cost of one vector's bytes.
    """

    def __init__(
        self,
        vectors: DataFrame,
        element_type: str,
        parts: int,
        sizes: Mapping[str, int],
    ):
        def sum_partial_grams(batch: pa.Table) -> pa.Table:
            first_row = batch.select(["lang", "id"]).sort_by("id").slice(0, 1)
            return first_row.append_column(
                "gram", pa.array([sum_gram_matrices(batch).tobytes()])
            )

        self.table = vectors
        self.element_type = element_type
        self._sizes = sizes
        partial_grams_df = self.table.where("gram IS NOT NULL").select(
            "lang", "id", "gram"
        )
        if parts > _MAX_COLLECTED_GRAMS:
            buckets = partial_grams_df.withColumn(
                "lane", pmod(F.hash("id"), _MAX_COLLECTED_GRAMS)
            ).groupBy("lang", "lane")
            partial_grams_df = buckets.applyInArrow(
                sum_partial_grams, "lang string, id long, gram binary"
            )
        self.grams = {
            lang: sum_gram_matrices(rows)
            for (lang,), rows in groups(partial_grams_df.toArrow(), ["lang"])
        }

    def apply(
        self,
        df: DataFrame,
        partitioner: _BlockPartitioner,
        kernel: RowKernel,
        schema: str,
    ) -> list[DataFrame]:
        if dir_uris := self._folders_to_read(partitioner):
            return [self._read(df, dir_uris, kernel, schema)]
        return self._shuffle(df, partitioner, kernel, schema)

    @property
    def _width(self) -> int:
        return max(map(len, self.grams.values()), default=0)

    def _folders_to_read(self, partitioner: _BlockPartitioner) -> list[str]:
        """Return the vector directories, or an empty list if a shuffle is cheaper or a block would scan too much."""
        spark = self.table.sparkSession
        vector_bytes = _vector_bytes(self._width, self.element_type)
        if max(
            self._sizes.values(), default=0
        ) * vector_bytes > _READ_BLOCKS * get_task_bytes(spark):
            return []
        files = self.table.inputFiles()
        num_read = sum(
            num_blocks * self._sizes.get(lang, 0)
            for lang, num_blocks in partitioner.per_language().items()
        )
        num_shuffled = partitioner.pairs + (
            0 if "needed_by" in self.table.columns else sum(self._sizes.values())
        )
        is_read_cheaper = (
            num_read * vector_bytes
            + partitioner.count * len(files) * _FILE_OPEN_COST_BYTES
            <= _READS_PER_SHUFFLE * num_shuffled * vector_bytes
        )
        return get_arrow_dir_uris(spark, files) if is_read_cheaper else []

    def _read(
        self, df: DataFrame, dir_uris: Sequence[str], kernel: RowKernel, schema: str
    ) -> DataFrame:
        num_factors = self._width
        dtype = _DTYPES[self.element_type]

        def run_kernel(key: tuple, batch: pa.Table) -> pa.Table:
            partner_ids = np.sort(flatten_list_column(batch["partners"])[1])
            unique_ids = partner_ids[
                np.append(True, partner_ids[1:] != partner_ids[:-1])
            ]
            return kernel(
                key[0],
                batch,
                unique_ids,
                load_vectors(dir_uris, key[0], unique_ids, num_factors, dtype),
            )

        return map_blocks(df, ["lang"], run_kernel, schema)

    def _shuffle(
        self,
        df: DataFrame,
        partitioner: _BlockPartitioner,
        kernel: RowKernel,
        schema: str,
    ) -> list[DataFrame]:
        dtype = _DTYPES[self.element_type]

        def run_kernel(key: tuple, batch: pa.Table, payloads: pa.Table) -> pa.Table:
            return kernel(key[0], batch, *unpack_block_payloads(payloads, dtype))

        routed_df = self.table
        if "needed_by" not in routed_df.columns:
            by_partner = df.selectExpr(
                "block", "lang", "explode(partners) AS id"
            ).groupBy("lang", "id")
            # Force a sort-merge join: Spark badly underestimates the vector size and would otherwise broadcast them.
            routed_df = routed_df.hint("merge").join(
                by_partner.agg(collect_set("block").alias("needed_by")), ["lang", "id"]
            )
            routed_df = (
                spool(routed_df.drop("gram"))
                if len(partitioner.waves) > 1
                else routed_df
            )

        def build_wave(wave: range) -> DataFrame:
            def pack_payloads(key: tuple, batch: pa.Table) -> pa.Table:
                packed = pack_block_payloads(batch, wave)
                return packed.append_column(
                    "lang", pa.array([key[0]] * len(packed), pa.string())
                )

            payloads_df = map_groups(
                routed_df.select("lang", "id", "needed_by", "vector"),
                ["lang"],
                pack_payloads,
                _BLOCK_PAYLOAD_SCHEMA,
            )
            wave_df = (
                df.where(col("block").between(wave[0], wave[-1]))
                if len(partitioner.waves) > 1
                else df
            )
            return cogroup_blocks(
                wave_df,
                partition_by_block(payloads_df, partitioner.count),
                ["lang"],
                run_kernel,
                schema,
            )

        return [build_wave(wave) for wave in partitioner.waves]

    def release(self) -> None:
        """Do nothing; the caller that stored the vectors is responsible for deleting them."""


def _vector_bytes(num_factors: int, element_type: str) -> int:
    return 8 + num_factors * _DTYPES[element_type].itemsize


def _materialize_waves(
    waves: Sequence[DataFrame], materialize: Materializer
) -> DataFrame:
    """Materialize and union the waves of a step, cleaning up each wave's shuffle files before the next one starts."""
    materialized_dfs = []
    for wave_df in waves:
        if materialized_dfs:
            cleanup_shuffle_files(wave_df.sparkSession)
        materialized_dfs.append(materialize(wave_df))
    return union_all(materialized_dfs)


class _InteractionBlocks:
    """The observed pairs as block-partitioned adjacency lists, for solving one side.

    Each row has arrays of its ``partners``, its ``confidences``, and the other side's blocks that need its vector
    (``needed_by``). Each slice of a high-degree row yields partial sums of its normal equations, which are then added.
    """

    def __init__(
        self,
        pairs_df: DataFrame,
        partitioner: _BlockPartitioner,
        other_partitioner: _BlockPartitioner | None = None,
    ):
        self.blocks = partitioner
        self._other_blocks = other_partitioner.count if other_partitioner else 1
        self.in_parts = partitioner.has_slices or len(partitioner.waves) > 1
        pairs_df = (
            other_partitioner.place(pairs_df, "other_block")
            if other_partitioner
            else pairs_df.withColumn("other_block", lit(0))
        )
        entries = sort_array(collect_list(struct(partitioner.partner, "confidence")))
        self.table = (
            partition_by_block(partitioner.place(pairs_df, "block"), partitioner.count)
            .groupBy("block", "lang", col(partitioner.row).alias("id"), "sliced")
            .agg(
                entries[partitioner.partner].alias("partners"),
                entries["confidence"].alias("confidences"),
                collect_set("other_block").alias("needed_by"),
            )
            .sortWithinPartitions("block", "lang", "id")
        )

    def _for_all_blocks(self, sliced_df: DataFrame) -> DataFrame:
        return sliced_df.withColumn(
            "needed_by", sequence(lit(0), lit(self._other_blocks - 1))
        )

    def ids(self) -> DataFrame:
        """Return each row's ``lang``, ``id`` and ``needed_by``."""
        ids_df = self.table.where("NOT sliced").select("lang", "id", "needed_by")
        if not self.blocks.has_slices:
            return ids_df
        return ids_df.union(
            self._for_all_blocks(
                self.table.where("sliced").select("lang", "id").distinct()
            )
        )

    def solve(
        self,
        fixed: FixedVectors,
        regularization: float,
        materialize: Materializer = spool,
    ) -> DataFrame:
        """Solve for each row's packed ``vector`` given the other side, with its ``n_pairs`` and ``loss`` contribution.

        Unsliced rows and slices share one pass over the fixed vectors. If ``in_parts`` is set, the results are stored
        with ``materialize``.
        """
        regularized_grams = {
            lang: matrix + regularization * np.eye(len(matrix))
            for lang, matrix in fixed.grams.items()
        }
        dtype = _DTYPES[fixed.element_type]

        def solve_unsliced(
            lang: str, batch: pa.Table, ids: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            return solve_rows(batch, ids, vectors, regularized_grams[lang])

        def solve_or_sum(
            lang: str, batch: pa.Table, ids: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            results = [
                (
                    compute_slice_sums(group, ids, vectors)
                    if is_sliced
                    else solve_unsliced(lang, group, ids, vectors)
                )
                for (is_sliced,), group in groups(batch, ["sliced"])
            ]
            return pa.concat_tables(
                [_SOLUTION_OR_SUMS_SCHEMA.empty_table(), *results],
                promote_options="permissive",
            )

        def solve_sliced(key: tuple, batch: pa.Table) -> pa.Table:
            return solve_from_sums(batch, regularized_grams[key[0]], dtype)

        if not self.blocks.has_slices:
            waves = fixed.apply(
                self.table, self.blocks, solve_unsliced, _SOLUTION_SCHEMA
            )
            return _materialize_waves(waves, materialize) if self.in_parts else waves[0]
        results_df = _materialize_waves(
            fixed.apply(
                self.table,
                self.blocks,
                solve_or_sum,
                from_arrow_schema(_SOLUTION_OR_SUMS_SCHEMA).toDDL(),
            ),
            materialize,
        )
        totals_df = _sum_arrays(
            results_df.where("scale IS NOT NULL"), ["lang", "id", "scale"]
        )
        sliced_df = totals_df.groupBy("lang", "id").agg(
            collect_list(struct("scale", "sums")).alias("tiers")
        )
        sliced_solutions_df = materialize(
            map_groups(
                self._for_all_blocks(sliced_df),
                ["lang"],
                solve_sliced,
                _SOLUTION_SCHEMA,
            )
        )
        return (
            results_df.where("scale IS NULL")
            .drop("scale", "sums")
            .union(sliced_solutions_df)
        )


def _build_confidence_pairs(interactions_df: DataFrame, alpha: float) -> DataFrame:
    """Return session-item pairs with their confidence, floored at 1, the confidence of an unobserved pair."""
    lang = col("lang") if "lang" in interactions_df.columns else lit(ALL_LANGUAGES)
    confidence = greatest(col("weight") * float(alpha), lit(1.0))
    id_cols = [col(name).cast("long") for name in ("seq", "item_id")]
    return interactions_df.select(
        lang.alias("lang"), *id_cols, confidence.alias("confidence")
    )


def _build_factor_table(
    solved_df: DataFrame, id_col: str, element_type: str
) -> DataFrame:
    def unpack_batch(_key: tuple, batch: pa.Table) -> pa.Table:
        vectors = unpack_vectors(batch["vector"], _DTYPES[element_type])
        return batch.drop_columns("vector").append_column(
            "vector", from_matrix(vectors)
        )

    schema = f"lang string, {id_col} long, n_pairs long, vector array<{element_type}>"
    return map_groups(
        solved_df.selectExpr("lang", f"id AS {id_col}", "n_pairs", "vector"),
        [],
        unpack_batch,
        schema,
    )


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model: the ``vector`` and ``n_pairs`` of each ``seq`` and each ``item_id``, per ``lang``."""

    settings: AlsSettings
    sessions: DataFrame
    items: DataFrame

    @cached_property
    def _fixed_items(self) -> FixedVectors:
        vectors = self.items.selectExpr("lang", "item_id AS id", "vector")
        items_per_lang = dict(self.items.groupBy("lang").count().collect())
        element_type = _element_type(vectors)
        num_items = sum(items_per_lang.values())
        if num_items * _vector_bytes(
            self.settings.factors, element_type
        ) <= get_broadcast_bytes(vectors.sparkSession):
            return _BroadcastVectors(_pack_vectors(vectors), element_type)
        return _StoredVectors(
            spool(_pack_vectors(vectors)),
            element_type,
            parts=num_items,
            sizes=items_per_lang,
        )

    def prepare_fold_in(self) -> FixedVectors:
        """Eagerly broadcast or spool the item vectors instead of waiting for the first ``fold_in`` call."""
        return self._fixed_items

    def fold_in(self, interactions_df: DataFrame, alpha: float = 1) -> DataFrame:
        """Compute vectors for unseen sessions, holding the item vectors fixed.

        Items unknown to the model are ignored, and a session with no known items gets no row. By default the
        weights are used as confidences unscaled; pass the model's ``alpha`` to scale them as in training.
        """
        join_keys = ["lang", "item_id"]
        known_pairs_df = stage(
            lookup_join(
                _build_confidence_pairs(interactions_df, alpha),
                self.items.select(*join_keys),
                join_keys,
                "left_semi",
            )
        )
        session_blocks = _InteractionBlocks(
            known_pairs_df,
            _BlockPartitioner(known_pairs_df, "seq", "item_id", self.settings.factors),
        )
        solved_df = session_blocks.solve(
            self._fixed_items, self.settings.regularization
        )
        return _build_factor_table(solved_df, "seq", self._fixed_items.element_type)


class _AlsTrainer:
    """Runs ALS iterations from the initial item vectors ``start``. Holds cached tables and files until it is closed.

    Caching preserves the adjacency lists' partitioning across steps. A lost block is recomputed from the stored pairs.
    """

    def __init__(
        self, interactions_df: DataFrame, settings: AlsSettings, start: Column
    ):
        spark = interactions_df.sparkSession
        self._pair_files = ExitStack()
        pairs_df = self._pair_files.enter_context(
            temporary_spool(_build_confidence_pairs(interactions_df, settings.alpha))
        )
        side_cols = [("seq", "item_id"), ("item_id", "seq")]
        session_partitioner, item_partitioner = run_concurrently(
            spark,
            lambda cols: _BlockPartitioner(pairs_df, *cols, settings.factors),
            side_cols,
        )
        self._sides = _InteractionBlocks(
            pairs_df, session_partitioner, item_partitioner
        ), _InteractionBlocks(pairs_df, item_partitioner, session_partitioner)
        run_concurrently(spark, lambda side: side.table.persist().count(), self._sides)
        self._spark, self._settings = spark, settings
        initial_items_df = self._sides[1].ids().withColumn("vector", start)
        self.items = _pack_vectors(initial_items_df)
        self.element_type = _element_type(initial_items_df)
        self._items_are_stored = False
        self._session_files = ExitStack()
        self._item_files = ExitStack()

        vector_bytes = _vector_bytes(settings.factors, self.element_type)
        broadcast_limit = get_broadcast_bytes(spark) * min(
            1, _MAX_BROADCASTS_PER_FIT / settings.iterations
        )
        self._broadcasts_items = item_partitioner.rows * vector_bytes <= broadcast_limit
        self._step_bytes = item_partitioner.pairs * vector_bytes
        self._stale_bytes = 0
        self.is_large = self._step_bytes > _STALE_BLOCKS * get_task_bytes(spark)

    def _solve(
        self, side: _InteractionBlocks, fixed: FixedVectors, temp_files: ExitStack
    ) -> DataFrame:
        return side.solve(
            fixed,
            self._settings.regularization,
            lambda df: temp_files.enter_context(temporary_spool(df)),
        )

    def _free_step(self, temp_files: ExitStack) -> None:
        """Delete a finished step's fixed vectors, and clean up stale shuffle files once they exceed the threshold."""
        temp_files.close()
        self._stale_bytes += self._step_bytes
        if self._stale_bytes > _STALE_BLOCKS * get_task_bytes(self._spark):
            cleanup_shuffle_files(self._spark)
            self._stale_bytes = 0

    def stored_items(self) -> DataFrame:
        """Materialize and return ``items``, so that they are computed at most once per iteration."""
        if not self._items_are_stored:
            self.items, self._items_are_stored = (
                self._item_files.enter_context(temporary_spool(self.items)),
                True,
            )
        return self.items

    def iterate(self) -> _StoredVectors:
        """Solve and return the session vectors, and set ``items`` to the (possibly lazy) solution against them.

        Both are valid only until the next iteration.
        """
        session_side, item_side = self._sides
        if self._broadcasts_items:
            fixed_items = _BroadcastVectors(self.items, self.element_type)
        else:
            fixed_items = _StoredVectors(
                self.stored_items(),
                self.element_type,
                item_side.blocks.count,
                item_side.blocks.sizes,
            )
        self._free_step(self._session_files)

        solved_df = self._solve(session_side, fixed_items, self._session_files)
        if not session_side.in_parts:
            solved_df = self._session_files.enter_context(temporary_spool(solved_df))
        session_vectors = _StoredVectors(
            solved_df,
            self.element_type,
            session_side.blocks.count,
            session_side.blocks.sizes,
        )
        fixed_items.release()
        self._free_step(self._item_files)

        self.items, self._items_are_stored = (
            self._solve(item_side, session_vectors, self._item_files),
            item_side.in_parts,
        )
        return session_vectors

    def close(self) -> None:
        """Unpersist the adjacency lists and delete the files of the pairs and the last steps."""
        for side in self._sides:
            side.table.unpersist()
        self._pair_files.close()
        self._item_files.close()
        self._free_step(self._session_files)


def fit_als(
    interactions_df: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit one model per ``lang`` on unique pairs of ``seq`` and ``item_id`` with a ``weight``.

    Without a ``lang`` column, a single model is fitted under ``both``. Item vectors are initialized to small values
    derived only from the seed and item id, so the result doesn't depend on input order or partitioning.
    """
    random_value_sql = (
        f"CAST(xxhash64({settings.seed}L, id, factor) / pow(2, 63) / 100 AS float)"
    )
    initial_vector = expr(
        f"transform(sequence(1, {settings.factors}), factor -> {random_value_sql})"
    )
    with closing(_AlsTrainer(interactions_df, settings, initial_vector)) as trainer, (
        _LARGE_FIT_SEMAPHORE if trainer.is_large else nullcontext()
    ):
        for _ in range(settings.iterations):
            session_vectors = trainer.iterate()
        solutions = {"seq": session_vectors.table, "item_id": trainer.stored_items()}
        return FactorModel(
            settings,
            *[
                spool(
                    _build_factor_table(solutions[id_col], id_col, trainer.element_type)
                )
                for id_col in solutions
            ],
        )


def compute_loss_history(
    interactions_df: DataFrame, settings: AlsSettings, start: Callable[[Column], Column]
) -> list[float]:
    """Return the regularized loss over all session-item pairs after each iteration.

    ``start`` maps an item id to its initial vector, whose precision is used throughout the fit. No pass over unobserved
    pairs is needed: solving an item yields its full loss contribution, leaving only the sessions' penalty to add.
    """
    losses = []
    with closing(_AlsTrainer(interactions_df, settings, start(col("id")))) as trainer:
        for _ in range(settings.iterations):
            session_penalty = settings.regularization * sum(
                map(np.trace, trainer.iterate().grams.values())
            )
            (item_loss,) = trainer.stored_items().agg(F.sum("loss")).first()
            losses.append(float(session_penalty + (item_loss or 0.0)))
    return losses
