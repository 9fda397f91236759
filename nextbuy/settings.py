"""Library-wide defaults and the two memory limits that determine the execution strategy."""

from pyspark.sql import SparkSession

LIST_LENGTH = 10
DEFAULT_LANGUAGE = "pt"
ALL_LANGUAGES = "both"

BROADCAST_BYTES_KEY = "spark.nextbuy.broadcastBytes"
TASK_BYTES_KEY = "spark.nextbuy.taskBytes"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a set of vectors, in bytes. Larger sets are shuffled in blocks."""
    threshold = int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 << 20)))
    max_result_size = spark._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    return min(threshold, max_result_size // 2) if max_result_size else threshold


def get_task_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the vector blocks that a NumPy task holds in memory at once."""
    return int(spark.conf.get(TASK_BYTES_KEY, str(64 << 20)))


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for CPU-bound stages with small inputs, which Spark would otherwise partition by size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
