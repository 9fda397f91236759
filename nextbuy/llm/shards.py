"""Range-partition a corpus into shards by document id, for operators that preserve document order.

Spark's built-in range partitioning samples new boundaries on every run and reads all texts to do so. These boundaries
depend only on the ids, so each shard and everything derived from it is reproducible.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, pmod, when, xxhash64

from nextbuy.llm.columns import constant_array
from nextbuy.llm.workers import text_bytes

DOCUMENTS_PER_SHARD = 2048

# Past this limit the shard size grows instead of the shard count, which bounds every table with one row per shard.
MAX_SHARDS = 50_000

_SAMPLES_PER_SHARD = 16


def compute_shard_boundaries(
    docs: DataFrame, docs_per_shard: int = DOCUMENTS_PER_SHARD
) -> list[int]:
    """Return the starting id of every shard except the first, in ascending order. Each is an existing ``doc_id``."""
    ids = docs.select(col("doc_id").cast("long")).dropna()
    shard_size = max(docs_per_shard, ids.count() / MAX_SHARDS)
    stride = math.ceil(shard_size / _SAMPLES_PER_SHARD)
    sampled_ids = (
        ids.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0)
        .distinct()
        .toArrow()["doc_id"]
    )
    step = math.ceil(shard_size / stride)
    return sorted(sampled_ids.to_pylist())[step::step]


def assign_shard(doc_id: Column, boundaries: Sequence[int]) -> Column:
    """Return the shard index of ``doc_id`` by binary search over the sorted ``boundaries``.

    The index is the number of boundaries less than or equal to the id. Null ids go to shard 0.
    """
    boundary_array = constant_array(boundaries, "long")
    steps = constant_array(
        (2**power for power in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= doc_id, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def partition_texts_by_shard(
    docs: DataFrame, docs_per_shard: int = DOCUMENTS_PER_SHARD
) -> DataFrame:
    """Return ``shard``, ``doc_id`` and binary ``text``, one shard per partition, sorted by id (nulls first), then text."""
    boundaries = compute_shard_boundaries(docs, docs_per_shard)
    doc_id = col("doc_id").cast("long")
    sharded = docs.select(
        assign_shard(doc_id, boundaries).alias("shard"),
        doc_id.alias("doc_id"),
        text_bytes().alias("text"),
    )
    return sharded.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        "doc_id", "text"
    )
