"""Helpers for applying Python functions to full document texts in Arrow batches."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nextbuy.llm.columns import text_or_empty


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def apply_text_udf(
    func: Callable[[bytes], Any], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. Only the text column is sent to the Python worker."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(process_batch, spark_type)(text_bytes(text))


def sample_documents(docs: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of about ``sample_size`` documents that is deterministic regardless of partitioning."""
    fraction = min(1.0, sample_size / max(1, docs.count()))
    uniform_hash = (
        pmod(xxhash64(lit(seed), "doc_id", text_or_empty()), lit(2**53)) / 2**53
    )
    return docs.where(uniform_hash < fraction)


class WorkerSingleton:
    """Lazily builds one object per Python worker from plain broadcast data and caches it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
