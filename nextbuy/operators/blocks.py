"""Apply NumPy kernels to DataFrames in blocks of bounded size.

Every operator here buffers a full input block before emitting output. This allows large matrix multiplications and
avoids a local socket stall seen on some Linux kernels when a worker writes heavily while a lot of input is pending.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nextbuy.kernels.arrays import coalesce_batches, groups
from nextbuy.settings import get_task_bytes

_ROW_BATCH_SIZE = 16_384
_MAX_TASKS = 100_000


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[tuple, pa.Table], pa.Table | None],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``kernel`` to batches of rows that share a key, without a shuffle. A key may span multiple calls."""
    # Leave memory headroom: sorting by key and converting the rows creates several copies.
    max_block_bytes = get_task_bytes(df.sparkSession) // 2

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, max_block_bytes):
            for key, group in groups(block, keys):
                for offset in range(0, len(group), _ROW_BATCH_SIZE):
                    if (
                        result := kernel(key, group.slice(offset, _ROW_BATCH_SIZE))
                    ) is not None:
                        yield from result.to_batches()

    return df.mapInArrow(process_partition, schema)


def partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by ``block`` id. The caller must number the blocks from 0 and bound their size."""
    # Both sides of a cogroup may derive from the same table. Re-alias the columns to avoid ambiguous references.
    aliased = df.withColumn("block", col("block").cast("int")).toDF(*df.columns)
    return aliased.repartitionById(min(max(1, num_blocks), _MAX_TASKS), "block")


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[tuple, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``kernel`` once per key within each block. Input from ``partition_by_block`` is not reshuffled."""

    def process_block(block: pa.Table) -> pa.Table:
        return pa.concat_tables(
            kernel(key, group) for key, group in groups(block, keys)
        )

    return df.groupBy("block").applyInArrow(process_block, schema)


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[tuple, pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``kernel`` to each key's left and right rows within each block. Keys missing on either side are skipped.

    Co-partition both inputs with ``partition_by_block`` to avoid another shuffle.
    """

    def process_block(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        right_groups = dict(groups(right_block, keys))
        results = [
            kernel(key, group, right_groups[key])
            for key, group in groups(left_block, keys)
            if key in right_groups
        ]
        return pa.concat_tables(results) if results else pa.table({})

    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
