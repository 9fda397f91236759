"""Intermediate results that survive executor loss, stored under ``spark.checkpoint.dir``."""

import atexit
import gc
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextbuy.sources.files import qualify_path, make_dir_cleanup

CHECKPOINT_DIR = "spark.checkpoint.dir"

_PROCESS_TEMP_DIRS: dict[str, str] = {}
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_process_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Return this process's temp directory under ``parent_dir``. The temp directory is deleted on exit."""
    if parent_dir not in _PROCESS_TEMP_DIRS:
        temp_dir = f"{parent_dir.rstrip('/')}/scratch-{uuid.uuid4().hex}"
        atexit.register(make_dir_cleanup(spark, temp_dir))
        _PROCESS_TEMP_DIRS.setdefault(parent_dir, temp_dir)
    return _PROCESS_TEMP_DIRS[parent_dir]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, defaulting to a temp directory in the warehouse."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if qualify_path(spark, warehouse_dir).startswith("file:") and not is_local_mode:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return _get_process_temp_dir(spark, warehouse_dir)


def get_spool_dir(spark: SparkSession) -> str:
    """Return the directory for this process's spooled data, which is deleted on exit."""
    return _get_process_temp_dir(spark, get_shared_dir(spark))


def new_spool_path(spark: SparkSession) -> str:
    """Return a unique path under ``get_spool_dir``."""
    return f"{get_spool_dir(spark)}/{uuid.uuid4().hex}"


def new_scoped_path(spark: SparkSession) -> str:
    """Return a new spool path that is deleted when the active ``scratch_scope``, if any, exits."""
    path = new_spool_path(spark)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(make_dir_cleanup(spark, path))
    return path


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Partitioning is preserved, except inside a ``scratch_scope``."""
    if _SCOPE.get() is not None:
        return spool(rows)
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spool(rows: DataFrame) -> DataFrame:
    """Like ``stage``, but via Parquet, so readers can split large partitions and get accurate size statistics."""
    return _parquet_round_trip(rows, new_scoped_path(rows.sparkSession))


@contextmanager
def temporary_spool(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``spool``, but delete the files when the context exits. The DataFrame must not be read afterwards."""
    path = new_spool_path(rows.sparkSession)
    cleanup = make_dir_cleanup(rows.sparkSession, path)
    try:
        yield _parquet_round_trip(rows, path)
    finally:
        cleanup()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Treat everything this thread stages or spools inside the context as a ``temporary_spool``, deleted on exit."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def spool_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Spool the result of ``compute`` and delete any intermediate data it staged or spooled."""
    path = new_scoped_path(spark)
    with scratch_scope():
        return _parquet_round_trip(compute(), path)


def cleanup_shuffle_files(spark: SparkSession, wait: float = 0) -> None:
    """Trigger cleanup of the shuffle files of completed queries.

    Spark's ContextCleaner only detects them after a garbage collection, which an idle JVM may delay for 30 minutes.
    Python GC runs first because uncollected Python objects hold references to JVM objects. A query that has just
    finished is released asynchronously, so set ``wait`` to a few seconds if no later call will clean up its shuffles.
    """
    gc.collect()
    time.sleep(wait)
    spark._jvm.System.gc()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
